"""Structured Streaming jobs: the ingest job, running counters, the collector."""
