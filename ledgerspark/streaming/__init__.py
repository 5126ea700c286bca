"""Structured Streaming jobs over a folder where bill files arrive."""
