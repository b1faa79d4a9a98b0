"""Idempotent job entry points that take input DataFrames and output locations."""
