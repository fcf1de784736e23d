"""Extract authors, keywords, edges and their ids from parsed articles."""
