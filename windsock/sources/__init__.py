"""Readers and writers: stored tables, topics (Parquet or Kafka) and the weather service."""
