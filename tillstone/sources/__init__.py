"""Data sources and sinks: Parquet, CSV, deliveries, the catalog, table stores and databases."""
