"""Structured Streaming jobs over the arriving layoff feed."""
