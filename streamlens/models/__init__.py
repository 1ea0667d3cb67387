"""Iterative statistics and small ML models. Every pass over the data runs in Spark."""
