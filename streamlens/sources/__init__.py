"""Data sources: stored tables, Kafka topics and load generators."""
