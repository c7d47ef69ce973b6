"""Operators for preparing text corpora: deduplication, decontamination, quality, mixing, extraction."""
