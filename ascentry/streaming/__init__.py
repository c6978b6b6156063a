"""Structured Streaming jobs that keep tables current as levels and files arrive."""
