"""Spark-native processing of e-commerce activity logs.

Log messages carry one or more text lines. The library splits them into
lines, routes user, merchant and error lines, validates user actions, keeps
per-merchant and per-brand action counters, finds the busiest purchase
window, and archives raw and structured lines. Every step is a DataFrame
transform, so the same code runs on batch tables and Structured Streaming
micro-batches.
"""

__version__ = "0.1.0"
