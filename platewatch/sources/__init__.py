"""Readers and writers for input tables, paginated feeds, files, databases and published tables."""
