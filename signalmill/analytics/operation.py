"""Machine operation metrics: run time, consumption and signal statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.aggregates import decimal_mean
from signalmill.functions.time import elapsed_micros, utc_day
from signalmill.functions.values import is_valid, is_valid_measurement
from signalmill.model import DAY, MAX_GAP, MINUTE, SERIES_KEY
from signalmill.operators import ordered
from signalmill.operators.intervals import (
    collapse_runs,
    split_holds_by_bucket,
    with_hold_intervals,
)

RUN_SIGNAL = "run"
ENERGY_SIGNAL = "energy"


def _filter_valid_readings(readings: DataFrame, browse_name: str) -> DataFrame:
    return readings.filter((F.col("browse_name") == browse_name) & is_valid())


def compute_time_weighted_means(
    readings: DataFrame, width_us: int = MINUTE
) -> DataFrame:
    """Compute the mean per series and bucket, weighting each value by its hold duration.

    An error code ends the preceding hold interval and contributes no duration itself.
    """
    holds = with_hold_intervals(
        readings.select(*SERIES_KEY, "ts", "value"), SERIES_KEY, ["ts"]
    ).filter(is_valid())
    weighted_sum = F.sum(F.col("value") * F.col("held_us")).cast("double")
    return (
        split_holds_by_bucket(holds, width_us)
        .filter(F.col("held_us") > 0)
        .groupBy(*SERIES_KEY, F.timestamp_micros("bucket_us").alias("ts"))
        .agg(
            F.sum("held_us").alias("covered_us"),
            (weighted_sum / F.sum("held_us")).alias("weighted_mean"),
        )
    )


def compute_on_off_intervals(readings: DataFrame) -> DataFrame:
    """Compute on/off intervals per status series, each ending at a state change or a data gap."""
    states = readings.filter(F.col("is_run_status") & is_valid()).select(
        *SERIES_KEY, "ts", "id", (F.col("value") != 0).alias("is_on")
    )
    runs = ordered.apply_sliced_window(
        collapse_runs(states, SERIES_KEY, ["is_on"], tiebreak="id", max_gap=MAX_GAP),
        keys=SERIES_KEY,
        order=["start_ts", "id"],
        slice_no=ordered.time_slice("start_ts"),
        successor=ordered.next_row("start_ts"),
    )
    ended_by_change = elapsed_micros("end_ts", "successor.start_ts") <= MAX_GAP
    end_ts = F.when(ended_by_change, F.col("successor.start_ts")).otherwise(
        F.col("end_ts")
    )
    return runs.select(
        *SERIES_KEY,
        "start_ts",
        end_ts.alias("end_ts"),
        "is_on",
        F.when(ended_by_change, "change").otherwise("silence").alias("ended_by"),
        elapsed_micros("start_ts", end_ts).alias("duration_us"),
        F.col("n_rows").alias("n_readings"),
    )


def compute_daily_run_time(readings: DataFrame) -> DataFrame:
    """Compute run time, idle time, utilization and start count per machine and UTC day."""
    states = _filter_valid_readings(readings, RUN_SIGNAL).select(
        "controller", "ts", "id", (F.col("value") != 0).alias("runs")
    )
    holds = with_hold_intervals(states, ["controller"], ["ts", "id"], previous=["runs"])
    is_running = F.col("runs")
    starts_in_bucket = (
        is_running & ~F.col("previous.runs") & (F.col("from_us") >= F.col("bucket_us"))
    )

    def sum_duration_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held_us")).otherwise(0))

    return (
        split_holds_by_bucket(holds, DAY)
        .groupBy("controller", utc_day(F.timestamp_micros("bucket_us")).alias("day"))
        .agg(
            sum_duration_where(is_running).alias("running_us"),
            sum_duration_where(~is_running).alias("standing_us"),
            F.try_divide(sum_duration_where(is_running), F.sum("held_us")).alias(
                "utilization"
            ),
            F.count_if(starts_in_bucket).alias("n_starts"),
        )
    )


def with_run_state(measurements: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `run_state` with an as-of join: running, standing, or unknown if missing or stale."""
    statuses = _filter_valid_readings(readings, RUN_SIGNAL).select(
        "controller", "ts", F.struct("ts", "id", "value").alias("report")
    )
    timeline = measurements.withColumn("slice_no", ordered.time_slice()).unionByName(
        ordered.with_overlap(statuses, look_back=MAX_GAP), allowMissingColumns=True
    )
    # The default RANGE frame includes ties, so a status with the same timestamp also matches.
    as_of_window = Window.partitionBy("controller", "slice_no").orderBy("ts")
    is_fresh = elapsed_micros("last.ts", "ts") <= MAX_GAP
    state = F.when(F.col("last.value") == 0, "standing").otherwise("running")
    return (
        timeline.withColumn("last", F.max("report").over(as_of_window))
        .filter(F.col("report").isNull())
        .withColumn("run_state", F.when(is_fresh, state).otherwise("unknown"))
        .select(*measurements.columns, "run_state")
    )


def summarize_by_run_state(readings: DataFrame) -> DataFrame:
    """Compute count, mean, min and max per measurement and machine run state."""
    measurements = readings.filter(is_valid_measurement()).select(
        *SERIES_KEY, "ts", "value"
    )
    return (
        with_run_state(measurements, readings)
        .groupBy(*SERIES_KEY, "run_state")
        .agg(
            F.count("*").alias("n_readings"),
            decimal_mean().alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_daily_consumption(
    readings: DataFrame, counter_name: str = ENERGY_SIGNAL
) -> DataFrame:
    """Compute a counter's increase per UTC day, treating any decrease as a reset to zero."""
    lagged_readings = ordered.apply_sliced_window(
        _filter_valid_readings(readings, counter_name).select(
            *SERIES_KEY, "ts", "value"
        ),
        keys=SERIES_KEY,
        order=["ts"],
        slice_no=ordered.time_slice(),
        previous=ordered.previous_row("value"),
    )
    delta = F.col("value") - F.coalesce("previous.value", "value")
    increase = F.when(delta < 0, F.col("value")).otherwise(delta)
    return lagged_readings.groupBy(*SERIES_KEY, utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_readings"),
        F.count_if(delta < 0).alias("n_resets"),
        F.sum(increase).cast("decimal(25,6)").alias("consumption"),
        F.max_by("value", "ts").alias("closing_value"),
    )
