"""Tests for ``fixcast.sources``."""
