"""Queries that return small result sets for dashboard charts and panels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.aggregates import decimal_mean
from signalmill.functions.columns import quote_identifier
from signalmill.functions.time import bucket, elapsed_micros, to_micros
from signalmill.functions.values import is_valid
from signalmill.model import MAX_GAP, SECOND, SERIES_KEY, bucket_width
from signalmill.operators.ordered import with_overlap
from signalmill.operators.pivot import has_code
from signalmill.sources.pruning import get_max_timestamp_us, filter_since


def resolve_now_micros(df: DataFrame, now: datetime | None = None) -> int:
    """Return `now` in epoch microseconds, defaulting to the latest `ts` to suit archived data."""
    if now is not None:
        return to_micros(now)
    return get_max_timestamp_us(df) or 0


def get_recent_readings(
    readings: DataFrame,
    browse_names: Sequence[str],
    now: datetime | None = None,
    lookback_us: int = 10 * SECOND,
    limit: int = 10,
) -> DataFrame:
    """Return the latest readings of the given signals within `lookback_us`, ranked newest first."""
    latest = (
        filter_since(readings, resolve_now_micros(readings, now) - lookback_us)
        .filter(F.col("browse_name").isin(*browse_names))
        .orderBy(F.desc("ts"), F.desc("id"))
        .limit(limit)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("ts", "id", "browse_name", "value")), asc=False
    )
    return latest.select(F.posexplode(sorted_rows)).select(
        (F.col("pos") + 1).alias("recency"), "col.ts", "col.browse_name", "col.value"
    )


def get_latest_rows(wide_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` buckets of a wide table, newest first."""
    return wide_df.orderBy(F.desc("ts")).limit(limit)


def downsample(readings: DataFrame, n_pixels: int = 2000) -> DataFrame:
    """Return the first, last, minimum and maximum valid value per series and pixel column.

    These four points render the same line chart as the full data (M4; Jugel et al., 2014).
    """
    valid_readings = readings.filter(is_valid())
    start_us, end_us = valid_readings.agg(
        F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    start_us, span_us = (
        (0, 1) if start_us is None else (start_us, end_us - start_us + 1)
    )
    offset_type = "bigint" if span_us * n_pixels < 2**63 else "decimal(20,0)"
    offset_us = (F.unix_micros("ts") - start_us).cast(offset_type)
    pixel = F.call_function("div", offset_us * n_pixels, F.lit(span_us)).cast("int")
    return valid_readings.groupBy(*SERIES_KEY, pixel.alias("pixel")).agg(
        F.count("*").alias("n_readings"),
        F.min_by("value", "ts").alias("first_value"),
        F.max_by("value", "ts").alias("last_value"),
        F.min("value").alias("min_value"),
        F.min(F.struct("value", "ts"))["ts"].alias("min_ts"),
        F.max("value").alias("max_value"),
        F.min(F.struct(-F.col("value"), "ts"))["ts"].alias("max_ts"),
    )


def compute_forward_filled_means(
    readings: DataFrame,
    codes: Sequence[str],
    resolution: str = "1S",
    max_age_us: int = MAX_GAP,
) -> DataFrame:
    """Pivot bucket means to one column per code, forward-filling nulls for up to `max_age_us`."""
    column_names = {code: code.lower() for code in sorted(codes, key=str.lower)}
    bucket_means = (
        readings.filter(has_code(codes) & is_valid())
        .groupBy(bucket("ts", bucket_width(resolution)).alias("ts"))
        .agg(
            *(
                decimal_mean(F.when(F.col("code") == code, F.col("value"))).alias(name)
                for code, name in column_names.items()
            )
        )
    )
    fill_window = Window.partitionBy("slice_no").orderBy("ts")

    def forward_fill(name: str) -> Column:
        mean = F.col(quote_identifier(name))
        observation = F.when(mean.isNotNull(), F.struct("ts", mean.alias("mean")))
        last_observed = F.last(observation, ignorenulls=True).over(fill_window)
        return F.when(
            elapsed_micros(last_observed["ts"], "ts") <= max_age_us,
            last_observed["mean"],
        )

    return (
        with_overlap(bucket_means, look_back=max_age_us)
        .withColumns({name: forward_fill(name) for name in column_names.values()})
        .filter(~F.col("is_copy"))
        .drop("slice_no", "is_copy")
    )
