"""Data sources and sinks: Parquet and CSV directories, catalog tables and scratch storage."""
