"""Clean, impute, profile and dimensionally model tabular data on Spark."""

__version__ = "0.1.0"
