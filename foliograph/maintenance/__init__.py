"""Integrity audits and incremental merges for the stored graph."""
