"""Batch jobs: file loads, backfills, incremental merges and table maintenance."""
