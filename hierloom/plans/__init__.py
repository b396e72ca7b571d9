"""Whole jobs: the scheduled refresh, backfills, report persistence and named jobs."""
