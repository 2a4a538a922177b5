"""Structured Streaming versions of the ingest and seasonality jobs."""
