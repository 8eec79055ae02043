"""Sliding-window statistics for live trend panels.

Readings are counted no matter how late they arrive, so windows can never be finalized. Running
totals are therefore kept in the result table, not in a state store that would grow without bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.time import bucket, add_micros
from signalmill.functions.values import is_valid
from signalmill.model import MINUTE, VALUE_TYPE
from signalmill.sources import inputs
from signalmill.sources.period_table import PeriodTable
from signalmill.sources.pruning import Periods
from signalmill.sources.tables import conform_to_schema
from signalmill.streaming.running import start_foreach_batch
from signalmill.workspace import cached

WINDOW_MINUTES = 5

_KEY = ["code", "window_start"]
_SCHEMA = (
    "code string, window_start timestamp, n_readings bigint, mean_value double, "
    f"min_value {VALUE_TYPE}, max_value {VALUE_TYPE}, total decimal(32,6), batch bigint"
)


def _open_trends_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, _SCHEMA, ts="window_start")


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """Read the statistics for all windows, including the most recent."""
    return _open_trends_table(spark, path).read().drop("total", "batch")


def _compute_window_contributions(
    readings: DataFrame, window_minutes: int
) -> DataFrame:
    """Compute each minute's contribution to each window.

    Pre-aggregating by minute avoids exploding individual readings.
    """
    minute_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(window_minutes - 1).cast("bigint"))
    )
    return (
        readings.filter(is_valid())
        .groupBy("code", bucket("ts", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("back", minute_offsets)
        .withColumn("window_start", add_micros("minute", -F.col("back") * MINUTE))
    )


def add_readings(
    spark: SparkSession,
    path: str,
    readings: DataFrame,
    batch: int,
    window_minutes: int = WINDOW_MINUTES,
) -> None:
    """Merge a batch into its windows. Rows store their last batch ID, so retries are idempotent."""
    table = _open_trends_table(spark, path)
    with cached(_compute_window_contributions(readings, window_minutes)) as updates:
        existing_df = table.read(Periods.of(updates, "window_start"))
        pending_df = updates.join(
            existing_df.filter(F.col("batch") >= batch), _KEY, "left_anti"
        )
        merged_df = (
            existing_df.union(
                conform_to_schema(pending_df.withColumn("batch", F.lit(batch)), _SCHEMA)
            )
            .groupBy(_KEY)
            .agg(
                F.sum("n_readings").alias("n_readings"),
                F.sum("total").alias("total"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.max("batch").alias("batch"),
            )
            .withColumn(
                "mean_value", F.col("total").cast("double") / F.col("n_readings")
            )
        )
        table.replace_periods(conform_to_schema(merged_df, _SCHEMA))


def start_trends(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    window_minutes: int = WINDOW_MINUTES,
    interval_s: float = 60,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Maintain the mean, minimum and maximum per code over windows that slide by one minute.

    `output` holds the streaming state, so it must only be used with a single `checkpoint`.
    """

    def process_batch(readings: DataFrame, batch: int) -> None:
        add_readings(spark, output, readings, batch, window_minutes)

    stream = inputs.stream_readings(spark, source, max_batch_bytes)
    return start_foreach_batch(stream, process_batch, checkpoint, interval_s, once)
