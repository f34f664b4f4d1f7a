"""Multi-step jobs: the daily run, backfills, restarts, corrections and series."""
