"""Readers and writers for Parquet datasets, snapshot archives, CSV files and SQL databases."""
