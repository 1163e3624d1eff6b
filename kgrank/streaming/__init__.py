"""Structured Streaming jobs that keep stored tables and rankings up to date."""
