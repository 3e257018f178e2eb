"""Batch jobs that write their results."""
