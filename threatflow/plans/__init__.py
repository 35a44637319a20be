"""Batch jobs that define each run's reads, transformations, writes and data retention."""
