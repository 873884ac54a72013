"""Structured Streaming versions of the detection jobs."""
