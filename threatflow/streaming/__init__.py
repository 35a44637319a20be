"""Structured Streaming versions of the five-minute batch jobs."""
