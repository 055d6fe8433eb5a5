"""Scans and sinks: files with row positions, CSV, Parquet tables, JDBC."""
