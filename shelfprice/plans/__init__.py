"""Whole batch jobs: the daily page run, feed ingest and the report refresh."""
