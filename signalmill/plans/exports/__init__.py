"""Exports to downstream systems, and ad-hoc SQL."""
