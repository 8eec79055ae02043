"""Models trained on the long table."""
