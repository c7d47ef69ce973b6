"""Incremental ingestion and curation with Structured Streaming (``availableNow`` runs)."""
