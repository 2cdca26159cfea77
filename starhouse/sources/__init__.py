"""Declared schemas, raw readers and the warehouse layout."""
