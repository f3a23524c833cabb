"""Tests for ``fixcast.models``."""
