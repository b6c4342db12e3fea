"""Structured Streaming jobs that run the data quality checks and update tables as record versions arrive."""
