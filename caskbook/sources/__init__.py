"""Data sources and sinks: input tables, landed pages, the transactional store and scratch storage."""
