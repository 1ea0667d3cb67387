"""Keyed streaming pipelines and failure-recovery telemetry analytics for PySpark."""

__version__ = "0.1.0"
