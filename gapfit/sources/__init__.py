"""Readers and writers for CSV, Parquet, versioned tables and the shared work directory."""
