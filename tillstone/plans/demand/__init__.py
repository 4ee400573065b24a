"""Monthly demand aggregation and forecasting."""
