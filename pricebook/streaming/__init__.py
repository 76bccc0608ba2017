"""Structured Streaming jobs that keep tables and feeds current as rows arrive."""
