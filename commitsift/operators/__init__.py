"""Reusable DataFrame transformations that do not read or write user-visible storage."""
