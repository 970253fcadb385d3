"""Batch maintenance jobs that modify a lake. Each is safe to interrupt and rerun."""
