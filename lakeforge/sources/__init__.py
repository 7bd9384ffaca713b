"""Readers, writers, named tables and storage layout rewrites."""
