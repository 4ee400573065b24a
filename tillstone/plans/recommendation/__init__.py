"""Purchases, product similarity and recommendations."""
