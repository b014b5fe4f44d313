"""Structured Streaming ingestion and incrementally maintained aggregates."""
