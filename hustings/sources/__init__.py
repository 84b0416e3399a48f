"""Readers and writers: parquet tables, delimited text, JSON archives, JDBC."""
