"""Readers and writers: Parquet tables, CSV snapshots, JDBC, JSON payloads, fitted state."""
