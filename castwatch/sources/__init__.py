"""Readers and writers of collections: Parquet tables, JSON-lines dumps, layouts."""
