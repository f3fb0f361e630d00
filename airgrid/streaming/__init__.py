"""Structured Streaming jobs over arriving reading files."""
