"""Readers and writers at the edges: Parquet tables, the bus, spool files."""
