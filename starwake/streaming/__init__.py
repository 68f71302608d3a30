"""Structured Streaming jobs. State is stored in committed tables, so jobs can restart from the files alone."""
