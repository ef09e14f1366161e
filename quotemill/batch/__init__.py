"""Batch jobs over topic history and collections."""
