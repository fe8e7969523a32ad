"""Structured Streaming jobs over the queue's message stream."""
