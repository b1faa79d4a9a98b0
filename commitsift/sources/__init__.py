"""Readers that parse tables, CSV files, search responses and git histories into typed rows."""
