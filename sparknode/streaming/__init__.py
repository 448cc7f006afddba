"""Structured Streaming jobs over arriving citation rows and training logs."""
