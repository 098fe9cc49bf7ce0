"""Declared table schemas, readers and writers."""
