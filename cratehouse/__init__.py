"""A music catalogue warehouse on PySpark: raw CSV ingestion, a validated star schema and analytics."""

__version__ = "0.1.0"
