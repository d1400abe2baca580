"""Batch sources and sinks: named Parquet tables, text, JSON, catalog and JDBC."""
