"""Readers: Parquet tables, raw pipe-delimited logs and the shared events table."""
