"""Structured Streaming versions of the running summaries and ingest jobs."""
