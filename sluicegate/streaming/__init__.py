"""Streaming ingestion, and streaming monitors for messages and the delivery log."""
