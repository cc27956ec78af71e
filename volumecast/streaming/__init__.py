"""Structured Streaming jobs over the arriving export files."""
