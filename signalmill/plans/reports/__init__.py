"""Reports on the long table."""
