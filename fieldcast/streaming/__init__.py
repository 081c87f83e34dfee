"""Structured Streaming jobs that update tables and models exactly once, even across restarts."""
