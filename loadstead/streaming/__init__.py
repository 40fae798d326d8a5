"""Structured Streaming jobs that ingest files as they arrive."""
