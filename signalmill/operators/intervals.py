"""Convert point-in-time readings into time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalmill.functions.aggregates import time_ordering_key
from signalmill.functions.columns import floor_to
from signalmill.functions.time import elapsed_micros
from signalmill.model import MAX_GAP, MILLISECOND, SIGNAL_KEY
from signalmill.operators.ordered import time_slice, with_overlap
from signalmill.workspace import materialize

_PARTIAL_RUN_COLUMNS = [
    "slice_no",
    "start_ts",
    "end_ts",
    "n_rows",
    "opens_slice",
    "closes_slice",
]


def with_hold_intervals(
    readings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_hold: int = MAX_GAP,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add `from_us` and `to_us`: each reading is valid until the next one, for at most `max_hold`.

    If `previous` is given, also add a struct of those columns from the preceding reading, provided
    it is at most `max_hold` older.
    """
    window = Window.partitionBy(*keys, "slice_no").orderBy(*order)
    start = F.unix_micros("ts")
    columns = {
        "from_us": start,
        "to_us": F.least(F.lead(start).over(window), start + max_hold),
    }
    if previous:
        is_recent = start - F.lag(start).over(window) <= max_hold
        columns["previous"] = F.when(is_recent, F.lag(F.struct(*previous)).over(window))
    return (
        with_overlap(
            readings, look_back=max_hold if previous else 0, look_ahead=max_hold
        )
        .withColumns(columns)
        .filter(~F.col("is_copy"))
        .drop("slice_no", "is_copy")
    )


def split_holds_by_bucket(intervals: DataFrame, width: int) -> DataFrame:
    """Explode hold intervals into one row per bucket, with `bucket_us` and the overlap, `held_us`.

    A zero-length interval produces one row, with `held_us` 0.
    """
    start = F.col("from_us")
    end = F.col("to_us")
    bucket_start = F.col("bucket_us")
    buckets = F.sequence(
        floor_to(start, width), F.greatest(start, end - 1), F.lit(width)
    )
    return intervals.withColumn("bucket_us", F.explode(buckets)).withColumn(
        "held_us", F.least(end, bucket_start + width) - F.greatest(start, bucket_start)
    )


def resample(
    readings: DataFrame, settings: DataFrame, max_hold: int = MAX_GAP
) -> DataFrame:
    """Resample each signal at its poll interval, forward-filling the last stored value.

    Each reading expands only to the ticks within its hold interval, so data gaps generate no rows.
    """
    poll_intervals = settings.filter(F.col("update_interval_ms") > 0).select(
        *SIGNAL_KEY,
        (F.col("update_interval_ms").cast("bigint") * MILLISECOND).alias("step")
    )
    polled_readings = readings.select(*SIGNAL_KEY, "ts", "id", "value").join(
        poll_intervals, SIGNAL_KEY
    )
    step = F.col("step")
    first_tick = floor_to(F.col("from_us") + step - 1, step)
    return (
        with_hold_intervals(polled_readings, SIGNAL_KEY, ["ts", "id"], max_hold)
        .filter(first_tick < F.col("to_us"))
        .withColumn("tick", F.explode(F.sequence(first_tick, F.col("to_us") - 1, step)))
        .select(
            *SIGNAL_KEY,
            F.timestamp_micros("tick").alias("ts"),
            "value",
            F.col("ts").alias("source_ts")
        )
    )


def _is_run_start(
    window: WindowSpec,
    state_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int | None,
) -> Column:
    """Return whether a row starts a new run instead of continuing the previous row's in `window`."""
    continues_run = F.lag(F.struct(*state_cols)).over(window) == F.struct(*state_cols)
    if max_gap is not None:
        continues_run &= (
            elapsed_micros(F.lag(end_col).over(window), start_col) <= max_gap
        )
    return ~F.coalesce(continues_run, F.lit(False))


def _runs_within_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    tiebreak: str,
    max_gap: int | None,
) -> DataFrame:
    """Build each slice's runs from their first and last rows, flagging runs at a slice boundary."""
    slice_window = Window.partitionBy(*keys, "slice_no").orderBy("ts", tiebreak)
    is_start = F.col("starts")
    row_number = F.col("place")
    next_is_start = F.lead(is_start).over(slice_window)

    def get_run_end_value(name: str) -> Column:
        return F.when(F.col("ends"), F.col(name)).otherwise(
            F.lead(name).over(slice_window)
        )

    return (
        sliced.withColumn(
            "starts", _is_run_start(slice_window, state_cols, "ts", "ts", max_gap)
        )
        .withColumns(
            {
                "place": F.row_number().over(slice_window),
                "ends": F.coalesce(next_is_start, F.lit(True)),
                "closes_slice": next_is_start.isNull(),
            }
        )
        .filter(is_start | F.col("ends"))
        .withColumns(
            {
                "start_ts": F.col("ts"),
                "end_ts": get_run_end_value("ts"),
                "n_rows": get_run_end_value("place") - row_number + 1,
                "opens_slice": row_number == 1,
                "closes_slice": get_run_end_value("closes_slice"),
            }
        )
        .filter(is_start)
        .select(*keys, *state_cols, tiebreak, *_PARTIAL_RUN_COLUMNS)
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    tiebreak: str,
    max_gap: int | None,
) -> DataFrame:
    """Merge runs that span slices. Only runs at a slice boundary share a cross-slice window partition."""
    interior_slice_no = F.when(
        ~F.col("opens_slice") & ~F.col("closes_slice"), F.col("slice_no")
    )
    merge_window = Window.partitionBy(*keys, "inside_of").orderBy("start_ts", tiebreak)
    is_start = ~F.col("opens_slice") | _is_run_start(
        merge_window, state_cols, "start_ts", "end_ts", max_gap
    )
    return (
        partial_runs.withColumn("inside_of", interior_slice_no)
        .withColumn("starts", is_start)
        .withColumn("run_no", F.count_if("starts").over(merge_window))
        .groupBy(*keys, "inside_of", "run_no", *state_cols)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_rows").alias("n_rows"),
            F.max(F.when(F.col("starts"), F.col(tiebreak))).alias(tiebreak),
        )
        .drop("inside_of", "run_no")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    tiebreak: str,
    max_gap: int | None = None,
    min_duration: int = 0,
) -> DataFrame:
    """Return one row per run of consecutive rows with equal `state_cols` and no gap above `max_gap`.

    Rows are ordered by `ts`, then the unique `tiebreak`. The output has the keys, the state columns,
    `start_ts`, `end_ts`, `n_rows` and the first row's `tiebreak`. Runs shorter than `min_duration`
    are dropped.
    """
    sliced = df.withColumn("slice_no", time_slice())
    meets_min_duration = elapsed_micros("start_ts", "end_ts") >= min_duration
    partial_runs = _runs_within_slices(
        sliced, keys, state_cols, tiebreak, max_gap
    ).filter(meets_min_duration | F.col("opens_slice") | F.col("closes_slice"))
    return _merge_partial_runs(
        partial_runs, keys, state_cols, tiebreak, max_gap
    ).filter(meets_min_duration)


def collapse_slowly_changing_runs(
    df: DataFrame, keys: Sequence[str], state_cols: Sequence[str], tiebreak: str
) -> DataFrame:
    """Like `collapse_runs` with no gap limit, optimized for a state that rarely changes.

    A slice with a single state is pre-aggregated to one row before any shuffle. Only the rows of
    the other slices are re-read and sorted.
    """
    sliced = df.withColumn("slice_no", time_slice())
    slice_key = [*keys, "slice_no"]
    slice_states = materialize(
        sliced.groupBy(*slice_key, *state_cols)
        .agg(
            F.min_by(tiebreak, time_ordering_key(tiebreak)).alias(tiebreak),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("is_alone", F.count("*").over(Window.partitionBy(slice_key)) == 1)
    )
    boundary_flags = dict.fromkeys(["opens_slice", "closes_slice"], F.lit(True))
    full_slice_runs = (
        slice_states.filter("is_alone").drop("is_alone").withColumns(boundary_flags)
    )
    multi_state_slices = materialize(
        slice_states.filter("NOT is_alone").select(slice_key)
    )
    multi_state_rows = sliced.join(multi_state_slices, slice_key, "left_semi")
    partial_runs = full_slice_runs.unionByName(
        _runs_within_slices(multi_state_rows, keys, state_cols, tiebreak, None)
    )
    return _merge_partial_runs(partial_runs, keys, state_cols, tiebreak, None)
