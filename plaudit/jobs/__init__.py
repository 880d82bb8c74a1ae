"""Batch jobs that read from input paths and write to output directories.

Input paths ending in ``.parquet`` are read as Parquet, and all others as delimited text.
"""
