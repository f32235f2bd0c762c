"""Structured Streaming jobs over a landing folder of small files."""
