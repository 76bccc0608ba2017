"""Batch jobs. Each takes a ``Run`` and updates the store atomically."""
