"""Readers and writers for source tables, id lists, landed files and stored tables."""
