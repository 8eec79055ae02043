"""Emit each bucket's mean once the watermark passes it, and record late readings separately.

Spark's built-in watermark advances between batches and silently drops late rows. This one advances
per reading in id order, so results are independent of batch boundaries and no reading is lost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.time import bucket
from signalmill.model import SECOND, VALUE_TYPE, bucket_width
from signalmill.operators.ordered import with_preceding_max
from signalmill.sources import inputs
from signalmill.sources.tables import BatchLog, LiveTable, conform_to_schema
from signalmill.streaming.running import start_foreach_batch
from signalmill.streaming.wide import MAX_DELAY_SECONDS
from signalmill.workspace import cached

_OPEN_BUCKETS_SCHEMA = "code string, ts timestamp, id bigint, total decimal(32,6), n_readings bigint, newest_us bigint"


def open_means(spark: SparkSession, path: str) -> BatchLog:
    """Open the log that holds the mean and minimum `id` for each code and closed bucket."""
    schema = "id bigint, code string, ts timestamp, value double, n_readings bigint"
    return BatchLog(spark, path, schema)


def open_late_readings(spark: SparkSession, path: str) -> BatchLog:
    """Open the log of readings that arrived after their bucket closed."""
    return BatchLog(
        spark, path, f"id bigint, code string, ts timestamp, value {VALUE_TYPE}"
    )


@dataclass(frozen=True)
class BucketAggregator:
    """Aggregates readings by bucket, storing the open buckets' partial sums with the checkpoint.

    The latest reading's bucket is always open, so the watermark can be derived from this state.
    """

    means: BatchLog
    late: BatchLog
    checkpoint: str
    width: int
    max_delay: int

    def advance(self, readings: DataFrame, batch: int) -> None:
        """Merge a micro-batch into the state and write closed-bucket means and late readings."""
        state_df = self._open_after(batch - 1).read()
        ts_us = F.unix_micros("ts")
        prev_max = F.lit(state_df.agg(F.max("newest_us")).first()[0]).cast("bigint")
        new_max = F.lit(
            readings.agg(F.greatest(F.max(ts_us), prev_max)).first()[0]
        ).cast("bigint")
        df = with_preceding_max(
            readings.select("id", "code", "ts", "value"), "id", ts_us, "mark"
        )
        is_late = self._is_closed_by(F.greatest("mark", prev_max))
        with cached(df), cached(self._sums(state_df, df.filter(~is_late))) as sums:
            mean = F.col("total").cast("double") / F.col("n_readings")
            self.late.write(df.filter(is_late), batch)
            self.means.write(
                sums.filter(self._is_closed_by(new_max)).withColumn("value", mean),
                batch,
            )
            self._open_after(batch).replace(sums.filter(~self._is_closed_by(new_max)))

    def _is_closed_by(self, max_ts_us: Column) -> Column:
        bucket_end_us = F.unix_micros(bucket("ts", self.width)) + self.width
        return F.coalesce(bucket_end_us <= max_ts_us - self.max_delay, F.lit(False))

    def _sums(self, state_df: DataFrame, on_time_df: DataFrame) -> DataFrame:
        exprs = {
            "total": F.col("value"),
            "n_readings": F.lit(1),
            "newest_us": F.unix_micros("ts"),
        }
        return (
            state_df.union(
                conform_to_schema(on_time_df.withColumns(exprs), _OPEN_BUCKETS_SCHEMA)
            )
            .groupBy("code", bucket("ts", self.width).alias("ts"))
            .agg(
                F.min("id").alias("id"),
                F.sum("total").alias("total"),
                F.sum("n_readings").alias("n_readings"),
                F.max("newest_us").alias("newest_us"),
            )
        )

    def _open_after(self, batch: int) -> LiveTable:
        """Return the state table of buckets still open after `batch`.

        Two tables alternate, so a retried batch can still read the previous batch's state.
        """
        return LiveTable(
            self.means.spark,
            f"{self.checkpoint}/open_{batch % 2}",
            _OPEN_BUCKETS_SCHEMA,
        )


def start_closed_means(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    late: str,
    checkpoint: str,
    resolution: str = "1S",
    max_delay_s: float = MAX_DELAY_SECONDS,
    interval_s: float = 5,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Append each code's mean when its bucket closes, and write late readings to `late`.

    A bucket closes on arrival of a reading at least `max_delay_s` past its end. Batches must arrive
    in id order, so `max_batch_bytes` should be at least the size of one long table batch.
    """
    if max_delay_s < 0:
        raise ValueError("max_delay_s must not be negative")
    sinks = open_means(spark, output), open_late_readings(spark, late)
    aggregator = BucketAggregator(
        *sinks, checkpoint, bucket_width(resolution), round(max_delay_s * SECOND)
    )
    stream = inputs.stream_readings(spark, source, max_batch_bytes)
    return start_foreach_batch(
        stream, aggregator.advance, checkpoint, interval_s, once, sinks
    )
