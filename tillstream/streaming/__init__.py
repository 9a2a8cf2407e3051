"""Structured Streaming jobs for feed ingestion and incrementally updated tables."""
