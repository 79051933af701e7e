"""Streaming ingestion of API pages."""
