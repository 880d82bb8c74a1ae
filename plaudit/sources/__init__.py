"""Readers for exports and word lists, output writers, and incrementally updated tables."""
