"""Tests for the txrisk library."""
