"""Replay-safe outputs on plain Parquet: counters, peak, archives, routed lines and errors."""
