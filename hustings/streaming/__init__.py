"""Structured Streaming ingestion of landed API pages."""
