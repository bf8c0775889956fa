"""Structured Streaming queries that keep files and tables up to date across restarts."""
