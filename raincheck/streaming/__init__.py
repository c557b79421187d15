"""Structured Streaming versions of the hourly jobs, and monitors for the staging stream."""
