"""Tests for ``fixcast.functions``."""
