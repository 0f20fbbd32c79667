"""Structured Streaming queries that load and monitor data from a landing directory."""
