"""Spark pipelines for payment risk: raw event ingestion, cleansing, quality gates and reporting."""

__version__ = "0.1.0"
