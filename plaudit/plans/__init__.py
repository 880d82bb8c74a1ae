"""Reusable query patterns that are robust to data skew."""
