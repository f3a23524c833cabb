"""Tests for ``fixcast.streaming``."""
