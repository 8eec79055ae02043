"""Sessionize readings into the periods during which each controller was connected.

A reading can arrive days late and merge two old sessions, which `session_window` supports only if
state is never evicted. Instead, each batch logs the time spans it covers, and adjacent spans are
merged on read. This makes the result independent of batch order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.time import bucket, elapsed_micros, utc_day
from signalmill.model import MAX_GAP
from signalmill.sources import inputs
from signalmill.sources.tables import BatchLog
from signalmill.streaming.running import start_foreach_batch

_SPAN_SCHEMA = (
    "controller string, day date, start_ts timestamp, end_ts timestamp, n_readings bigint, "
    "codes array<string>"
)


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge spans with the same key that overlap or are at most `MAX_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap", elapsed_micros(prev_max_end, "start_ts") > MAX_GAP
        )
        .withColumn("session_no", F.count_if("follows_gap").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_readings").alias("n_readings"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias(
                "codes"
            ),
        )
    )


def compute_daily_spans(readings: DataFrame) -> DataFrame:
    """Compute each controller's sessions within each UTC day.

    Readings in the same `MAX_GAP` bucket always share a session, so only the buckets need sorting.
    """
    day = utc_day("ts").alias("day")
    spans = readings.groupBy("controller", day, bucket("ts", MAX_GAP)).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_readings"),
        F.array_sort(F.collect_set("code")).alias("codes"),
    )
    return _merge_spans(spans, ["controller", "day"])


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read all sessions, including open ones. Spans are merged per day, then across days."""
    spans = BatchLog(spark, path, _SPAN_SCHEMA).read()
    sessions = _merge_spans(_merge_spans(spans, ["controller", "day"]), ["controller"])
    n_codes = F.size("codes").cast("bigint").alias("n_codes")
    return sessions.select("controller", "start_ts", "end_ts", "n_readings", n_codes)


def start_sessions(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    interval_s: float = 60,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Track each controller's connection sessions. Two missed heartbeats end a session."""
    span_log = BatchLog(spark, output, _SPAN_SCHEMA)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        span_log.write(compute_daily_spans(readings), batch_id)

    stream = inputs.stream_readings(spark, source, max_batch_bytes)
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [span_log]
    )
