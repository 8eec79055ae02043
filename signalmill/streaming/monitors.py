"""Live tables of the latest values, with one row of state per browse name or series."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.aggregates import latest_struct
from signalmill.functions.values import is_invalid_value, is_sentinel, is_valid
from signalmill.model import SCALED_TOPIC, SERIES_KEY, VALUE_TYPE, NameMapping
from signalmill.operators import loading
from signalmill.operators.messages import VALUE_COLUMNS
from signalmill.operators.ordered import with_rank
from signalmill.sources import inputs
from signalmill.sources.tables import LiveTable
from signalmill.streaming.running import start_foreach_batch
from signalmill.workspace import cached

REFRESH_SECONDS = 5

log = logging.getLogger(__name__)


def open_last_messages(spark: SparkSession, path: str) -> LiveTable:
    """Open the message monitor's output table."""
    return LiveTable(
        spark,
        path,
        "browse_name string, recency bigint, n_messages bigint, seq bigint, controller string, "
        "ts timestamp, value double, is_invalid boolean",
    )


def get_last_messages(messages: DataFrame, wire_keys: NameMapping = None) -> DataFrame:
    """Return the message count and last received message per browse name (batch or streaming)."""
    latest_df = (
        loading.filter_buffered(
            messages, ["browse_name", "controller", "ts", "value"], wire_keys
        )
        .filter(F.col("browse_name").isNotNull())
        .groupBy("browse_name")
        .agg(
            F.count("*").alias("n_messages"),
            latest_struct(["controller", "ts", *VALUE_COLUMNS], order=["seq"]).alias(
                "last"
            ),
        )
        .select("browse_name", "n_messages", "last.*")
    )
    return loading.sanitize(latest_df).withColumn("is_invalid", is_invalid_value())


def start_message_monitor(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    wire_keys: NameMapping = None,
    interval_s: float = REFRESH_SECONDS,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a table of the last message per browse name, newest first, and log the totals."""
    table = open_last_messages(spark, output)

    def process_batch(latest_df: DataFrame, batch_id: int) -> None:
        with cached(latest_df):
            with_age_df = latest_df.withColumn("age", F.bitwise_not("seq"))
            table.replace(with_rank(with_age_df, "age", "recency"))
            n_records, n_names = latest_df.agg(
                F.sum("n_messages"), F.count("*")
            ).first()
        log.info(
            "refresh %d: %d records of %d browse names",
            batch_id,
            n_records or 0,
            n_names,
        )

    messages = inputs.stream_messages(
        spark, source, [SCALED_TOPIC], max_batch_bytes=max_batch_bytes
    )
    stream = get_last_messages(messages, wire_keys)
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, output_mode="complete"
    )


def open_current_values(spark: SparkSession, path: str) -> LiveTable:
    """Open the table that holds the current value of each series."""
    return LiveTable(
        spark,
        path,
        "controller string, site string, namespace_index int, route_name string, code string, "
        f"ts timestamp, value {VALUE_TYPE}, is_sentinel boolean, last_valid_ts timestamp, "
        f"last_valid_value {VALUE_TYPE}, n_readings bigint",
    )


def _latest_per_code(readings: DataFrame) -> DataFrame:
    """Aggregate the streaming state. Including `code` in the grouping key avoids a sort."""
    valid_ts = F.when(is_valid(), F.col("ts"))
    return readings.groupBy(*SERIES_KEY, "code").agg(
        F.max("ts").alias("ts"),
        F.max_by("value", "ts").alias("value"),
        F.max(valid_ts).alias("last_valid_ts"),
        F.max_by("value", valid_ts).alias("last_valid_value"),
        F.count("*").alias("n_readings"),
    )


def _latest_per_series(per_code_df: DataFrame) -> DataFrame:
    return per_code_df.groupBy(SERIES_KEY).agg(
        F.max_by("code", "ts").alias("code"),
        F.max("ts").alias("ts"),
        F.max_by("value", "ts").alias("value"),
        is_sentinel(F.max_by("value", "ts")).alias("is_sentinel"),
        F.max("last_valid_ts").alias("last_valid_ts"),
        F.max_by("last_valid_value", "last_valid_ts").alias("last_valid_value"),
        F.sum("n_readings").alias("n_readings"),
    )


def start_current_values(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    interval_s: float = REFRESH_SECONDS,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Track the latest value per series by event time, so replays never overwrite newer values."""
    table = open_current_values(spark, output)

    def process_batch(per_code_df: DataFrame, batch_id: int) -> None:
        table.replace(_latest_per_series(per_code_df))

    stream = _latest_per_code(inputs.stream_readings(spark, source, max_batch_bytes))
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, output_mode="complete"
    )
