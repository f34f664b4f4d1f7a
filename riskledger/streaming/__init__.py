"""Structured Streaming versions of the state, report, reject and extract jobs."""
