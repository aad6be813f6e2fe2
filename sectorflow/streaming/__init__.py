"""Incremental processing of arriving raw trade lines."""
