"""Structured Streaming versions of landing, fetch auditing and the current film table."""
