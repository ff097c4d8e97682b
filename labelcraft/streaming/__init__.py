"""Structured Streaming jobs: incremental ingest and scoring with restarts."""
