"""Structured Streaming jobs that update tables incrementally as downloads, fetches and requests arrive."""
