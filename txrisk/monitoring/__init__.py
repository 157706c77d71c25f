"""Broker and consumer health monitoring: throughput, lag, skew and data loss."""
