"""Spark runtime utilities for all jobs: session setup, shared directories, caching and threading."""
