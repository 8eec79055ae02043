"""Long-running Structured Streaming services, each resumable from its checkpoint."""
