"""Structured Streaming versions of the alert feed and the sync pass."""
