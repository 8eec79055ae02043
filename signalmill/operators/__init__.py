"""DataFrame transformations used by the ingest and refresh jobs."""
