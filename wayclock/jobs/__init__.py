"""Batch jobs that combine operators with stores. Each is safe to interrupt and rerun."""
