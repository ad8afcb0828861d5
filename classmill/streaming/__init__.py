"""Structured Streaming jobs that keep tables, features and predictions current as files arrive."""
