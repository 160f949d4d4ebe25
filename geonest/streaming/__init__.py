"""Structured Streaming ingest and stateful jobs."""
