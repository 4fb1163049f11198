"""Structured Streaming jobs: running counts and post-table maintenance as files arrive."""
