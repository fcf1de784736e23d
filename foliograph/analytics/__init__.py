"""Adjacency lists, rankings and statistics of articles, authors and keywords."""
