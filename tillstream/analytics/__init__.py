"""Reports over the curated entities and the raw feeds."""
