"""Health checks that verify signals are polled and stored as configured."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.analytics.dashboards import resolve_now_micros
from signalmill.functions.aggregates import latest_struct, time_ordering_key
from signalmill.functions.columns import is_finite
from signalmill.functions.time import bucket, elapsed_micros, add_micros
from signalmill.model import (
    DAY,
    HEARTBEAT,
    MAX_GAP,
    MILLISECOND,
    MINUTE,
    SERIES_KEY,
    SIGNAL_KEY,
)
from signalmill.operators import ordered
from signalmill.operators.intervals import collapse_runs
from signalmill.operators.percentiles import exact_percentiles
from signalmill.operators.settings import filter_configured_samples
from signalmill.workspace import materialize

COMPARED_SETTINGS = ["site", "browse_name", "is_run_status", "tier"]


def liveness(
    readings: DataFrame,
    settings: DataFrame,
    now: datetime | None = None,
    max_gap_us: int = MAX_GAP,
) -> DataFrame:
    """Classify each configured signal as live, silent or never_seen, and flag down controllers.

    `now` defaults to the timestamp of the latest reading.
    """
    last_seen = materialize(
        readings.groupBy(SIGNAL_KEY).agg(F.max("ts").alias("last_ts"))
    )
    now_us = resolve_now_micros(last_seen.withColumnRenamed("last_ts", "ts"), now)
    staleness_us = F.lit(now_us).cast("bigint") - F.unix_micros("last_ts")
    state = (
        F.when(F.col("last_ts").isNull(), "never_seen")
        .when(staleness_us > max_gap_us, "silent")
        .otherwise("live")
    )
    is_controller_down = F.every(F.col("state") != "live").over(
        Window.partitionBy("controller")
    )
    return (
        settings.select(*SIGNAL_KEY, "site", "browse_name")
        .join(last_seen, SIGNAL_KEY, "left")
        .withColumns({"silent_us": staleness_us, "state": state})
        .withColumn("controller_down", is_controller_down)
    )


def detect_settings_drift(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per mismatch between a signal's latest reading and its settings."""
    configured = settings.select(
        *SIGNAL_KEY, F.struct(*COMPARED_SETTINGS).alias("wanted")
    )
    stored = (
        readings.groupBy(*SIGNAL_KEY, *COMPARED_SETTINGS)
        .agg(
            F.max("ts").alias("ts"), F.max_by("id", time_ordering_key("id")).alias("id")
        )
        .groupBy(SIGNAL_KEY)
        .agg(latest_struct(COMPARED_SETTINGS).alias("found"))
    )

    def build_finding(name: str, condition: Column, *values: Column) -> Column:
        left, right = (
            value.cast("string") for value in values or (F.lit(None), F.lit(None))
        )
        label = F.lit(name).alias("finding")
        return F.when(
            condition, F.struct(label, left.alias("configured"), right.alias("stored"))
        )

    expected, actual = F.col("wanted"), F.col("found")
    findings = F.array(
        build_finding("never_stored", actual.isNull()),
        build_finding("not_configured", expected.isNull()),
        *(
            build_finding(
                name, expected[name] != actual[name], expected[name], actual[name]
            )
            for name in COMPARED_SETTINGS
        ),
    )
    joined = configured.join(stored, SIGNAL_KEY, "full")
    return joined.select(*SIGNAL_KEY, F.inline(F.array_compact(findings)))


def _find_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps longer than `MAX_GAP` in each series.

    No such gap fits inside a bucket of width `MAX_GAP`, so readings are pre-aggregated by bucket.
    """
    bucket_bounds = readings.groupBy(*SERIES_KEY, bucket("ts", MAX_GAP)).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    day_slice = ordered.time_slice("first_ts", DAY)
    prev_bucket = ordered.previous_row("last_ts")
    return (
        ordered.apply_sliced_window(
            bucket_bounds, SERIES_KEY, ["first_ts"], day_slice, before=prev_bucket
        )
        .selectExpr(*SERIES_KEY, "before.last_ts AS gap_start", "first_ts AS gap_end")
        .withColumn("gap_us", elapsed_micros("gap_start", "gap_end"))
        .filter(F.col("gap_us") > MAX_GAP)
    )


def detect_outages(readings: DataFrame) -> DataFrame:
    """Find gaps longer than two heartbeats and count the controller's readings during each.

    A range join of gaps and readings could be quadratic. Instead, gap boundaries are unioned with
    the controller's per-minute counts, and the running count at the start is subtracted from that
    at the end. Only minutes containing a boundary are counted per timestamp. One heartbeat is
    trimmed from each end of the gap, because signals do not all stop at the same time.
    """
    gap = F.struct(*SERIES_KEY, "gap_start", "gap_end", "gap_us").alias("gap")
    endpoints = F.array(
        F.struct(
            add_micros("gap_start", HEARTBEAT).alias("ts"), F.lit(-1).alias("sign")
        ),
        F.struct(
            add_micros("gap_end", -HEARTBEAT - 1).alias("ts"), F.lit(1).alias("sign")
        ),
    )
    boundaries = materialize(_find_gaps(readings)).select(
        "controller", gap, F.inline(endpoints)
    )
    minute = bucket("ts", MINUTE).alias("minute")
    boundary_minutes = boundaries.select(
        "controller", minute, F.lit(True).alias("is_probed")
    ).distinct()
    group_ts = F.when(F.col("is_probed"), F.col("ts")).otherwise(F.col("minute"))
    counts = (
        readings.select("controller", "ts", minute)
        .join(materialize(boundary_minutes), ["controller", "minute"], "left")
        .groupBy("controller", group_ts.alias("ts"))
        .count()
    )
    running_counts = ordered.apply_sliced_window(
        counts.unionByName(boundaries, allowMissingColumns=True),
        keys=["controller"],
        order=["ts", "sign"],
        slice_no=ordered.time_slice(),
        n_so_far=ordered.running_sum(F.zeroifnull("count")),
    )
    return (
        running_counts.filter(F.col("sign").isNotNull())
        .groupBy("gap")
        .agg(F.sum(F.col("sign") * F.col("n_so_far")).alias("n_other_readings"))
        .select("gap.*", "n_other_readings")
    )


def detect_flatlines(
    samples: DataFrame, settings: DataFrame, min_duration_us: int = HEARTBEAT
) -> DataFrame:
    """Find intervals in which a measurement is stuck at a constant non-zero value."""
    # Map failed reads to zero: both end a run, and neither is reported.
    measurements = filter_configured_samples(
        samples, settings.filter("NOT is_run_status")
    ).withColumn("value", F.when(is_finite("value"), F.col("value")).otherwise(0.0))
    return (
        collapse_runs(
            measurements, SIGNAL_KEY, ["value"], "seq", MAX_GAP, min_duration_us
        )
        .filter(F.col("value") != 0)
        .withColumnsRenamed({"seq": "first_seq", "n_rows": "n_samples"})
        .select("first_seq", *SIGNAL_KEY, "value", "start_ts", "end_ts", "n_samples")
    )


def summarize_poll_intervals(samples: DataFrame, settings: DataFrame) -> DataFrame:
    """Summarize each signal's observed polling intervals, including stall and pause counts."""
    signal_window = Window.partitionBy(*SIGNAL_KEY, "slice_no").orderBy("ts")
    elapsed_us = elapsed_micros(F.lag("ts").over(signal_window), "ts")
    step, n_steps = F.col("step"), F.col("count")
    # A step of 0 marks a duplicate timestamp; -1 marks a signal's first poll or one after a pause.
    step_histogram = materialize(
        ordered.with_overlap(samples.select(*SIGNAL_KEY, "ts"), look_back=MAX_GAP)
        .withColumn("step", F.when(elapsed_us <= MAX_GAP, elapsed_us).otherwise(-1))
        .filter(~F.col("is_copy"))
        .groupBy(*SIGNAL_KEY, "step")
        .count()
        .join(settings.select(*SIGNAL_KEY, "update_interval_ms"), SIGNAL_KEY)
    )

    def count_steps_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_steps).otherwise(0))

    interval_us = F.col("update_interval_ms").cast("bigint") * MILLISECOND
    counts = step_histogram.groupBy(*SIGNAL_KEY, "update_interval_ms").agg(
        count_steps_where(step != 0).alias("n_polls"),
        count_steps_where(step == 0).alias("n_repeats"),
        (count_steps_where(step < 0) - 1).alias("n_pauses"),
        count_steps_where((step > 0) & (step > 2 * interval_us)).alias("n_stalls"),
    )
    percentiles = {"median_step_us": 50, "p99_step_us": 99, "max_step_us": 100}
    step_stats = exact_percentiles(
        step_histogram.filter(step > 0), SIGNAL_KEY, "step", percentiles, weight="count"
    )
    return counts.join(step_stats, SIGNAL_KEY, "left")
