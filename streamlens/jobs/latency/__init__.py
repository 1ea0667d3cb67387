"""Measure end-to-end latency at the output topic."""
