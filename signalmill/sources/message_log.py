"""File-backed topics for passing messages between services."""

from pyspark.sql import SparkSession

from signalmill import filesystem
from signalmill.model import MESSAGE_LOG_SCHEMA
from signalmill.sources.tables import BatchLog


def open_message_log(spark: SparkSession, path: str) -> BatchLog:
    """Open a message log partitioned by batch and topic. Rejected messages have a `reason`.

    If a batch is range-partitioned by `seq`, the consumer reads it in that order regardless of
    its micro-batch size. The consumer can start before the first message is written.
    """
    filesystem.ensure_directory(spark, path)
    schema = f"{MESSAGE_LOG_SCHEMA}, reason string"
    return BatchLog(spark, path, schema, partition_by=["topic"], keeps_order=True)
