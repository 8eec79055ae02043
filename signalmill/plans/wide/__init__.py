"""Queries on the signal catalog and the wide tables."""
