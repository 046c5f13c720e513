"""Readers and writers for the trace tables: Parquet tables, CSV shards and raw landed lines."""
