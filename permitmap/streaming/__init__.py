"""Structured Streaming variants of the validation and allocation jobs."""
