"""Readers for log messages (files or Kafka) with the fixed envelope schema."""
