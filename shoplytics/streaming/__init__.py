"""Structured Streaming ingestion and live aggregates of the shop's tables."""
