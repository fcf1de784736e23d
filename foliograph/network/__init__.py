"""The co-author network: pairs, components, centrality, cores and communities."""
