"""Incremental file ingestion and stream-maintained tables."""
