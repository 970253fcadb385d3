"""Structured Streaming jobs: the ingest service, the load-test feed and materialized views."""
