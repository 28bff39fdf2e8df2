"""Structured Streaming jobs that keep validation and alert results current as records arrive."""
