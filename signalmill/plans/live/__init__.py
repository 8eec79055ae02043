"""Live tables populated by streaming archived messages and readings."""
