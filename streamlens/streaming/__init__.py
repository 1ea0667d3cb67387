"""Streaming query execution and stateful streaming operators."""
