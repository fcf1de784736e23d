"""End-to-end pipelines that build a graph from a delivery of articles."""
