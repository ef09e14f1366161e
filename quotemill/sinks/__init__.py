"""Sinks that remain consistent when a write fails midway or is retried."""
