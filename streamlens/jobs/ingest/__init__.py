"""Ingest raw data into typed, persisted tables."""
