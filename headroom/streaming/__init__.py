"""Continuous versions of the usage jobs on Structured Streaming."""
