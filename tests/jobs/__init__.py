"""Tests for ``fixcast.jobs``."""
