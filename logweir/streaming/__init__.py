"""Structured Streaming applications, all restartable from their checkpoint."""
