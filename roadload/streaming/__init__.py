"""Continuous ingestion of landed feed files with Structured Streaming."""
