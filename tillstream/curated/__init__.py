"""Curated layer: typed, deduplicated entities derived from the raw feeds and used by all reports."""
