"""Structured Streaming loads of incoming sales lines."""
