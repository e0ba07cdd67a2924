"""Exact and sketch-based counts of customers per product and words per text."""
