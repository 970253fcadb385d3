"""Compact data sketches for approximate queries with stated error bounds."""
