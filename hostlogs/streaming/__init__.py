"""Structured Streaming jobs and idempotent incremental tables."""
