"""Composite jobs: the clean catalogue built once, and the named results over it."""
