"""Structured Streaming ingestion, running aggregates and anomaly alerts."""
