"""Tests for ``fixcast.operators``."""
