"""Structured Streaming jobs: draining the outbox, live log counts, text-log ingest."""
