"""Spark jobs for default-risk analytics in consumer lending."""

__version__ = "0.1.0"
