"""Incremental jobs over arriving snapshot files."""
