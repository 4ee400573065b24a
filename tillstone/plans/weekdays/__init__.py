"""In-store sales by day and weekday."""
