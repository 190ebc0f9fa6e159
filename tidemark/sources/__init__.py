"""Readers and writers: Parquet tables, text lines, CSV events, JSON, JDBC."""
