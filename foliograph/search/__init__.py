"""Batched lookups and full-text search over the stored graph."""
