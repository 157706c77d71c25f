"""Structured Streaming jobs: topic ingestion, continuously updated tables and real-time alerts."""
