"""Structured Streaming forms of the refresh and of the change-log monitors."""
