"""Readers and writers: tracker tables, CSV exports, history dumps and the warehouse."""
