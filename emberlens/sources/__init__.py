"""Readers and writers: Parquet tables, CSV and JSON documents."""
