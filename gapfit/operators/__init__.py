"""Generic DataFrame operators. None hardcodes dataset column names or creates a SparkSession."""
