"""Streaming jobs that incrementally update tables from Parquet feeds, with exactly-once semantics across restarts."""
