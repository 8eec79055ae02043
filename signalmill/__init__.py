"""Industrial signal telemetry on Spark: thin, clean, store, pivot and analyse readings."""

__version__ = "0.1.0"
