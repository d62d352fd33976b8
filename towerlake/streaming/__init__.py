"""Structured Streaming jobs: message ingest and live views."""
