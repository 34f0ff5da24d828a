"""Structured Streaming jobs over the quote-request log."""
