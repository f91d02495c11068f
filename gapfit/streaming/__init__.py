"""Structured Streaming jobs that incrementally update tables, profiles and models."""
