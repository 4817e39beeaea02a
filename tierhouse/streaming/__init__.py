"""Structured Streaming loads that incrementally update stored tables as files arrive."""
