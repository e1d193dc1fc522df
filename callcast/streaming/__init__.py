"""Structured Streaming jobs: cleaning appended bronze rows and ingesting page responses."""
