"""Readers and writers: Parquet tables, CSV files and delivered line files."""
