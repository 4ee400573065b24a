"""Reporting datasets for dashboards."""
