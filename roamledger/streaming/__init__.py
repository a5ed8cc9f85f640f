"""Structured Streaming jobs that incrementally update result tables as usage records arrive."""
