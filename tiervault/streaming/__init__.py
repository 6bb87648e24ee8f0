"""Structured Streaming jobs: landing ingest, per-batch dimension refresh, first-delivery dedup."""
