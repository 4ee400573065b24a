"""Tests for the training-data operators. All texts, pages and conversations are synthetic."""
