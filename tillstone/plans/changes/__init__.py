"""Incremental updates of stored tables from order changes."""
