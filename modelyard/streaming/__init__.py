"""Structured Streaming jobs that monitor, encode and score rows as their files arrive."""
