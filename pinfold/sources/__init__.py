"""Readers and writers for Parquet tables, raw files and CSV exports."""
