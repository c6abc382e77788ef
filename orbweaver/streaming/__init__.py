"""Structured Streaming jobs: ingest, alerting and running totals that survive restarts."""
