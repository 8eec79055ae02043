"""End-to-end streaming pipelines from messages to a wide table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.aggregates import decimal_mean
from signalmill.functions.time import elapsed_micros
from signalmill.jobs.refresh import CatalogTable, refresh_wide
from signalmill.model import (
    FLUSH_SECONDS,
    RAW_TOPIC,
    READING_KEY,
    RESOLUTIONS,
    SCALED_TOPIC,
    SECOND,
    VALUE_TYPE,
    NameMapping,
    bucket_width,
)
from signalmill.operators import loading
from signalmill.operators.ordered import first_per_key
from signalmill.operators.pivot import Selection, to_partial_sums, has_code, pivot_means
from signalmill.sources import inputs, plant_lists
from signalmill.sources.long_table import LongTable
from signalmill.sources.period_table import PeriodTable
from signalmill.sources.pruning import Periods
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.tables import conform_to_schema
from signalmill.sources.wide_table import WideTable
from signalmill.streaming.running import start, start_foreach_batch
from signalmill.workspace import cached

MAX_DELAY_SECONDS = 300

# Message fields stored in the live pivot's state. `id` is the message's `seq`.
_COUNTED_SCHEMA = (
    "controller string, site string, namespace_index int, route_name string, ts timestamp, "
    f"id bigint, code string, value {VALUE_TYPE}"
)


def start_live_pivot(
    spark: SparkSession,
    *,
    source: str,
    codes: Sequence[str],
    output: str,
    quarantine: str,
    checkpoint: str,
    wire_keys: NameMapping = None,
    resolution: str = "1S",
    max_delay_s: float = MAX_DELAY_SECONDS,
    interval_s: float = 5,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Incrementally pivot scaled messages for a small set of codes into a wide table of means.

    Messages whose event time differs from the broker timestamp by more than `max_delay_s` are
    quarantined. This is checked per message rather than against a watermark, so the result is
    independent of batch boundaries and order.
    """
    selection = Selection.of_codes(codes)
    state_table = PeriodTable(spark, f"{checkpoint}/counted", _COUNTED_SCHEMA)
    wide_table = WideTable(spark, output)
    quarantine_log = Quarantine(spark, quarantine).of_stage("live_pivot")
    exceeds_max_delay = F.abs(elapsed_micros("ts", "received_at")) > round(
        max_delay_s * SECOND
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        valid_df = loading.filter_valid(loading.validate_payloads(messages, wire_keys))
        flagged_df = valid_df.filter(has_code(codes)).withColumns(
            {
                "reason": F.when(exceeds_max_delay, "untimely"),
                "origin": F.col("topic"),
                "id": F.col("seq"),
            }
        )
        with cached(loading.select_output_columns(flagged_df, "id")) as df:
            on_time_df = conform_to_schema(loading.filter_valid(df), _COUNTED_SCHEMA)
            periods = Periods.of(on_time_df)
            combined_df = state_table.read(periods).union(on_time_df)
            state_table.replace_periods(first_per_key(combined_df, READING_KEY, ["id"]))
            means = pivot_means(
                to_partial_sums(state_table.read(periods)), resolution, selection
            )
            wide_table.merge(means, periods=periods)
            quarantine_log.write(loading.filter_rejected(df), batch_id)

    wide_table.widen(selection.types)
    stream = inputs.stream_messages(
        spark, source, [SCALED_TOPIC], max_batch_bytes=max_batch_bytes
    )
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [quarantine_log]
    )


def start_raw_to_wide(
    spark: SparkSession,
    *,
    source: str,
    rules: str,
    table: str,
    catalog: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    wire_keys: NameMapping = None,
    resolution: str = "1M",
    interval_s: float = FLUSH_SECONDS,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Scale and store raw messages, and incrementally refresh the catalog and wide table.

    The wide table gains a column whenever a new code appears, which a streaming aggregation
    cannot do. Readings with an unknown tier are stored but not processed further.
    """
    scaling_rules = plant_lists.read_rules_or_empty(spark, rules)
    long_table = LongTable(spark, table)
    catalog_table = CatalogTable(spark, catalog)
    wide_table = WideTable(spark, output)
    quarantine_log = Quarantine(spark, quarantine).of_stage("raw_to_wide")

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        validated_df = loading.scale_and_validate_raw(raw_df, scaling_rules, wire_keys)
        with cached(
            loading.select_output_columns(
                validated_df.withColumnRenamed("topic", "origin")
            )
        ) as df:
            long_table.append(loading.filter_valid(df))
            quarantine_log.write(loading.filter_rejected(df), batch_id)
            affected_periods = Periods.of(loading.filter_valid(df))
        # The first refresh pivots the whole table, to cover data loaded before the stream started.
        pending_df = long_table.read(
            affected_periods if wide_table.progress.read() else None
        )
        known_tier_df = pending_df.filter(F.col("tier").isin(*RESOLUTIONS))
        catalog_table.refresh(known_tier_df)
        selection = Selection.from_catalog(catalog_table.read(), resolution)
        refresh_wide(wide_table, known_tier_df, resolution, selection, backfill=False)

    stream = inputs.stream_messages(
        spark, source, [RAW_TOPIC], max_batch_bytes=max_batch_bytes
    )
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval_s, once, [quarantine_log]
    )


def start_closed_buckets(
    spark: SparkSession,
    *,
    source: str,
    codes: Sequence[str],
    output: str,
    checkpoint: str,
    resolution: str = "1S",
    max_delay_s: float = MAX_DELAY_SECONDS,
    interval_s: float = 5,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Append the means for each time bucket once, after the watermark passes it.

    Intended for consumers that cannot handle updates. Unlike `start_live_pivot`, this delays the
    most recent buckets and drops readings that arrive behind the watermark.
    """
    window = F.window("ts", f"{bucket_width(resolution)} microseconds")
    mean_exprs = [
        decimal_mean(F.when(F.col("code") == code, F.col("value"))).alias(code.lower())
        for code in sorted(codes, key=str.lower)
    ]
    bucket_means = (
        inputs.stream_readings(spark, source, max_batch_bytes)
        .filter(has_code(codes))
        .withWatermark("ts", f"{round(max_delay_s * 1000)} milliseconds")
        .groupBy(window)
        .agg(*mean_exprs)
        .select(F.col("window.start").alias("ts"), "*")
        .drop("window")
    )
    writer = bucket_means.writeStream.format("parquet").option("path", output)
    return start(writer, checkpoint, interval_s, once)
