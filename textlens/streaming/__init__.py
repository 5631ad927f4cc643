"""Structured Streaming jobs: landing, validating and scoring texts as they arrive."""
