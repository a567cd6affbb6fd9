"""Structured Streaming jobs that incrementally update stored totals as files arrive."""
