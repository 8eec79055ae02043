"""Queries on the message log."""
