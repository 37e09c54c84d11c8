"""Structured Streaming jobs that keep results current as log or text files arrive."""
