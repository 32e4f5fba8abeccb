"""Structured Streaming jobs that keep tables and models current as rows arrive."""
