"""Batch jobs that modify stored tables: load, merge, build, export and the scheduled run."""
