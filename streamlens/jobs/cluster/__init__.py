"""Cluster telemetry jobs: metrics, task placement, network counters and logs."""
