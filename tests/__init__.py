"""Tests for the streamlens library."""
