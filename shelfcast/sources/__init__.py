"""Readers and writers for CSV exports, Parquet tables and incremental batch tables."""
