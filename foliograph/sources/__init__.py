"""Readers and writers: tables, XML files, archives, edge files, job outputs and scratch space."""
