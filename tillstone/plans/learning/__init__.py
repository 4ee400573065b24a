"""Model training and evaluation on held-out months."""
