"""Structured Streaming jobs that keep the clean tables current."""
