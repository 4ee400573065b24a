"""Retail analytics on PySpark: raw ingestion, data quality checks, customer value, demand and recommendations."""

__version__ = "0.1.0"
