"""Structured Streaming queries that keep the stores current while messages arrive."""
