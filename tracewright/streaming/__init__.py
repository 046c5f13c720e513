"""Structured Streaming versions of ingestion and windowed counts."""
