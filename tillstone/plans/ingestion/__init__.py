"""Ingestion of delivered CSV files into raw tables."""
