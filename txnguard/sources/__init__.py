"""Readers and writers: Parquet tables, CSV exports, topic records and models."""
