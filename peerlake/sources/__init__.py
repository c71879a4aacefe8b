"""Readers and writers for Parquet folders, CSV files, scratch tables and the store."""
