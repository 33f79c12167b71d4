"""Structured Streaming jobs: incremental refresh of the gold tables and
streaming extraction with run-scoped deduplication."""
