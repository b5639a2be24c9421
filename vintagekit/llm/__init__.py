"""Operators for preparing large text corpora: deduplication, filtering, masking, encoding."""
