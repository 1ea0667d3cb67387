"""Measure throughput from the growth of topic offsets."""
