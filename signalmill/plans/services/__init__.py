"""The ingest services, run over archived samples and messages."""
