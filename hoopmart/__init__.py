"""A basketball warehouse on PySpark: batch loads, CDC replication, reports and quality checks."""

__version__ = "0.1.0"
