"""End-to-end jobs on the housing and restaurant data, composed from the operators."""
