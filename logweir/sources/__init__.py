"""Readers and writers for tables, topics and temporary files."""
