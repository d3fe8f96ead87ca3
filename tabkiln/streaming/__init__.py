"""Structured Streaming jobs that keep tables up to date and restart without data loss or duplicates."""
