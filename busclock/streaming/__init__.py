"""Structured Streaming versions of the GPS ingest, live positions, visits and travel times."""
