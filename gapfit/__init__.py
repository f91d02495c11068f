"""Train and evaluate regression models on wide tables with missing values using PySpark."""

__version__ = "0.1.0"
