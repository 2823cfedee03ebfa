"""Incremental jobs over arriving rows, built on Structured Streaming."""
