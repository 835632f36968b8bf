"""Readers: raw Parquet tables, declared-schema documents, JDBC and message folders."""
