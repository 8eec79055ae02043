"""Quarantine table for rejected messages and their reasons, so none is dropped silently."""

from pyspark.sql import DataFrame, SparkSession

from signalmill import filesystem
from signalmill.sources.tables import BatchLog

SCHEMA = "origin string, seq bigint, reason string, field_name string, kept_seq bigint, payload string"


class Quarantine:
    """A table of rejected messages, partitioned by stage. Each stage has its own batch IDs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def of_stage(self, stage: str) -> BatchLog:
        """Return the batch log for the given stage's partition."""
        return BatchLog(self.spark, f"{self.path}/stage={stage}", SCHEMA)

    def add_new(self, stage: str, rejected_df: DataFrame) -> None:
        """Append the rows not yet quarantined for `stage`, so reprocessing adds no duplicates."""
        log = self.of_stage(stage)
        log.write(
            rejected_df.join(log.read(), ["origin", "seq", "reason"], "left_anti")
        )

    def read(self) -> DataFrame:
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        return self.spark.read.schema(f"{SCHEMA}, stage string, batch bigint").parquet(
            *paths
        )
