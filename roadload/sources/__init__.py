"""Declared schemas and readers for the raw feeds."""
