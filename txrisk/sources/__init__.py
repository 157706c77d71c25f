"""Data sources and sinks: datasets, topics, tables and the shared scratch directory."""
