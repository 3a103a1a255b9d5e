"""Structured Streaming versions of the ingestion, scoring and aggregation jobs."""
