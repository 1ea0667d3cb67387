"""Realistic streaming workloads for failure testing: auction queries and per-user event processing."""
