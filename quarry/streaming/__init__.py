"""Structured Streaming jobs: ride messages and trip-file ingest."""
