"""Column expressions for text, keys, JSON and data cleaning."""
