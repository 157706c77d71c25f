"""Reusable DataFrame transformations: business rules and skew-safe primitives."""
