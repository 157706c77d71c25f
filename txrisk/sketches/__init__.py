"""Sketch-based algorithms for datasets too large for exact counts or all-pairs comparison."""
