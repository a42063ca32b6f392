"""Structured Streaming jobs: running counts, change application, ingestion."""
