"""SQL expression builders and numeric helpers used by the operators."""
