"""Incremental profiling, cleaning, features, scoring and metrics with Structured Streaming."""
