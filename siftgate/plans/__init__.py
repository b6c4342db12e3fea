"""Batch jobs for staging, data quality runs, retention, catch-up runs and database loads."""
