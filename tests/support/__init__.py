"""Test helpers: synthetic tables, pure-Python readers and row assertions."""
