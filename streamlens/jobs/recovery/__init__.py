"""Measure and model how runs recover from a worker failure."""
