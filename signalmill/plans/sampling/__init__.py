"""Queries on polled samples and the publish policy."""
