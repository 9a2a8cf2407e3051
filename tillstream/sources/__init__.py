"""Data sources: message topics, export files and the archive of raw feeds."""
