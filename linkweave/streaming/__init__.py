"""Streaming jobs over dump lines that arrive in micro-batches."""
