"""Read, validate, repair, load and write GraphSON dumps."""
