"""Readers of the raw feeds, the access log, the timeout list and stored snapshots."""
