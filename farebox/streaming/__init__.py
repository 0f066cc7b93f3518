"""Structured Streaming versions of the raw, curated and report jobs."""
