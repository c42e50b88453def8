"""Keyed Parquet tables, file operations and catalog registration."""
