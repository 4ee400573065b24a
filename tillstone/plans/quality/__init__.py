"""Profiling and data quality checks for the raw tables."""
