"""Readers and writers: Parquet tables, CSV uploads, storage layers, JDBC."""
