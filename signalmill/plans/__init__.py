"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A data directory contains one Parquet file or directory per table, named `<table>.parquet`. It is
treated as read-only: queries that write output use a new directory under `spark.checkpoint.dir`
and read their result back from there.
"""
