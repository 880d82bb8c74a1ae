"""Plaudit: PySpark analytics for reviews, business listings and friendship graphs."""

__version__ = "0.1.0"
