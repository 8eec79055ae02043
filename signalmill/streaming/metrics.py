"""Metrics service that converts scaled messages to metric points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalmill.model import SCALED_TOPIC, NameMapping
from signalmill.operators.points import payloads_to_points, to_line_protocol
from signalmill.sources import inputs
from signalmill.sources.points_table import PointsTable
from signalmill.sources.tables import BatchLog
from signalmill.streaming.running import start_foreach_batch
from signalmill.workspace import cached


def open_line_files(spark: SparkSession, path: str) -> BatchLog:
    """Open a batch log of UTF-8 text files with one line-protocol point per line."""
    return BatchLog(spark, path, "line string", "text")


def start_metrics(
    spark: SparkSession,
    *,
    source: str,
    points_table: str,
    lines: str,
    checkpoint: str,
    source_format: str = "parquet",
    topics: Sequence[str] = (SCALED_TOPIC,),
    wire_keys: NameMapping = None,
    tags: Sequence[str] = (),
    interval_s: float = 1,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Store each scaled message as a point at its event time and write it as line protocol.

    Points do not identify their origin. Use `tags` to add fields such as the controller to the
    line-protocol output.
    """
    table = PointsTable(spark, points_table)
    line_files = open_line_files(spark, lines)

    def process_batch(points: DataFrame, batch_id: int) -> None:
        with cached(points):
            table.append(points, batch_id)
            line_files.write(to_line_protocol(points, tags=tags), batch_id)

    messages = inputs.stream_messages(
        spark, source, topics, source_format, max_batch_bytes
    )
    stream = payloads_to_points(messages, tags, wire_keys)
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [line_files]
    )
