"""Readers for topics, document collections and the schema registry."""
