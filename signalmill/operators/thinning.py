"""Thin polled samples using warm-up, on-change, deadband and heartbeat policies.

Whether a sample is kept depends on the last *kept* one, which window functions cannot express.
A *lane* is one such policy applied to one signal, together with its state.

A signal that fits in one task is scanned in a single pass. Larger signals are split into blocks
that are scanned in parallel, with the same result:

1. Keeping a sample resets the state, so a block's outcome depends only on which of its samples is
   kept first. Each block lists its *routes*: the candidate samples and the end state for each.
2. The routes are resolved in block order, giving the actual start state of each block. Long route
   lists are first represented by a summary (`outline`), which is exact for blocks that keep
   nothing and identifies those that keep a sample; only those are read in full next iteration.
3. Every block is scanned from its actual start state.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.functions.columns import is_finite
from signalmill.model import HEARTBEAT, SAMPLE_SCHEMA, SIGNAL_KEY, WARMUP_SAMPLES
from signalmill.operators import ordered
from signalmill.operators import thinning_tasks as tasks
from signalmill.operators.blocks import (
    BLOCK_COLUMNS,
    BLOCK_KEY,
    BLOCK_START,
    Blocks,
    split_into_blocks,
)
from signalmill.operators.settings import filter_configured_samples
from signalmill.workspace import materialize

# Pickle the task module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tasks)

SAMPLE_COLUMNS = ["seq", *SIGNAL_KEY, "ts", "value"]
KEPT_SCHEMA = f"{SAMPLE_SCHEMA}, reason string, previous_kept double, n_skipped bigint"

_LANE_DEFAULTS = {
    **dict.fromkeys(BLOCK_START, 0),
    "lane_no": 0,
    "on_change": False,
    "keep_all": False,
    "warmup_left": 1,
    "n_skipped": 0,
}

BlockFunction = Callable[[tasks.Block, list[dict]], pa.Table]


def make_lanes(signals: DataFrame, **fields: Column | float) -> DataFrame:
    """Build one lane per row of `signals` that keeps the first sample plus any `fields` select.

    `signals` must be numbered as in `Blocks.signals`. The policy is set by `threshold`,
    `on_change`, `keep_all`, `heartbeat_us` and `warmup_left`. `held_us`, `held_value` and
    `newest_us` restore a lane's state. Lanes of the same signal need distinct `lane_no` values.
    """
    field_values = (
        _LANE_DEFAULTS
        | {name: F.col(name) for name in [*SIGNAL_KEY, "signal_no"]}
        | fields
    )
    schema = from_arrow_schema(tasks.LANE_SCHEMA)
    return signals.select(
        [
            F.lit(field_values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def make_policy_lanes(
    settings: DataFrame,
    warmup: int = WARMUP_SAMPLES,
    heartbeat: int = HEARTBEAT,
    **initial_state: Column,
) -> DataFrame:
    """Build a lane with the publish policy of each numbered signal in `settings`."""
    policy = {
        "threshold": F.when(~F.col("is_run_status"), F.col("variation_threshold")),
        "on_change": F.col("is_run_status"),
        "keep_all": F.col("publish_all"),
        "heartbeat_us": heartbeat,
        "warmup_left": warmup,
    }
    return make_lanes(settings, **(policy | initial_state))


def _apply_per_block(
    samples: DataFrame,
    lanes: DataFrame,
    block_func: BlockFunction,
    schema: StructType,
    by_arrival: bool,
) -> DataFrame:
    """Apply `block_func` to every block that has both samples and lanes."""
    empty_table = to_arrow_schema(schema).empty_table()

    def process_block(sample_rows: pa.Table, lane_rows: pa.Table) -> pa.Table:
        block_lanes = lane_rows.to_pylist()
        if not block_lanes or not sample_rows.num_rows:
            return empty_table
        sample_rows = sample_rows.select(BLOCK_COLUMNS)
        if by_arrival:
            block = tasks.Block.by_arrival(sample_rows, block_lanes[0]["newest_us"])
        else:
            block = tasks.Block.by_time(sample_rows)
        if not block:
            return empty_table
        return (
            block_func(block, block_lanes)
            .select(empty_table.column_names)
            .cast(empty_table.schema)
        )

    return (
        samples.groupBy(BLOCK_KEY)
        .cogroup(lanes.groupBy(BLOCK_KEY))
        .applyInArrow(process_block, schema)
    )


def _lanes_at_block_starts(blocks: Blocks, lanes: DataFrame) -> DataFrame:
    """Resolve each lane's state at the start of every block of a split signal, one row for each."""
    window = Window.partitionBy("signal_no").orderBy(BLOCK_START)
    preceding_max_us = F.max("last_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_lanes = (
        blocks.listing.select(*BLOCK_KEY, preceding_max_us.alias("earlier_us"))
        .join(lanes.drop(*BLOCK_START), "signal_no")
        .withColumn("newest_us", F.greatest("newest_us", "earlier_us"))
        .select([F.col(name).alias(name) for name in tasks.LANE_SCHEMA.names])
    )
    schema = from_arrow_schema(tasks.ROUTES_SCHEMA)
    routes = _apply_per_block(
        blocks.cut, block_lanes, tasks.routes, schema, blocks.by_arrival
    )
    materialized_routes = materialize(routes)
    key_cols = ["signal_no", "lane_no", *BLOCK_START]
    flagged_routes = materialized_routes.withColumn("needs_routes", F.lit(False))
    needs_full_routes = F.isnull("outline") | F.col("needs_routes")
    while True:
        start_states = materialize(
            flagged_routes.withColumn(
                "routes", F.when(needs_full_routes, F.col("routes"))
            )
            .repartition("signal_no", "lane_no")
            .sortWithinPartitions(key_cols)
            .mapInArrow(tasks.follow_routes, from_arrow_schema(tasks.STARTS_SCHEMA))
        )
        if start_states.where("is_guess").isEmpty():
            return start_states.select(tasks.LANE_SCHEMA.names)
        flagged_routes = materialized_routes.join(
            start_states.select(*key_cols, "needs_routes"), key_cols
        )


def _process_blocks(
    blocks: Blocks, lanes: DataFrame, block_func: BlockFunction, schema: StructType
) -> DataFrame:
    unsplit_results = _apply_per_block(
        blocks.whole, lanes, block_func, schema, blocks.by_arrival
    )
    if blocks.cut is None:
        return unsplit_results
    start_states = _lanes_at_block_starts(blocks, lanes)
    return unsplit_results.union(
        _apply_per_block(
            blocks.cut, start_states, block_func, schema, blocks.by_arrival
        )
    )


def thin(blocks: Blocks, lanes: DataFrame) -> DataFrame:
    """Return the samples each signal's lane keeps, with `reason`, `previous_kept` and `n_skipped`.

    Samples are ordered by `ts`, then `seq`. Blocks split by arrival are ordered by `seq`, and late
    samples (older than an earlier arrival) are ignored. Signals without a lane produce no rows.
    """
    return _process_blocks(
        blocks, lanes, tasks.kept_rows, StructType.fromDDL(KEPT_SCHEMA)
    )


def publish(blocks: Blocks, lanes: DataFrame) -> DataFrame:
    """Return the samples that `thin` would keep, adding only `reason`.

    Signals with `keep_all` bypass the Python workers, and their reason is `all` even in warm-up.
    """
    thinning_lanes = lanes.where("NOT keep_all")
    thinned = thin(blocks.of_signals(thinning_lanes), thinning_lanes).select(
        *SAMPLE_COLUMNS, "reason"
    )
    return thinned.union(_keep_all_samples(blocks, lanes.where("keep_all")))


def _keep_all_samples(blocks: Blocks, lanes: DataFrame) -> DataFrame:
    samples = blocks.whole if blocks.cut is None else blocks.whole.union(blocks.cut)
    samples = samples.join(
        lanes.select(*SIGNAL_KEY, "signal_no", "newest_us"), "signal_no"
    )
    if blocks.by_arrival:
        ts_us = F.unix_micros("ts")
        running_max_us = ordered.running_max(ts_us)
        samples = ordered.apply_sliced_window(
            samples, ["signal_no"], ["seq"], F.col("from_seq"), so_far=running_max_us
        )
        samples = samples.where(ts_us >= F.greatest("so_far", "newest_us"))
    return samples.select(*SAMPLE_COLUMNS, F.lit("all").alias("reason"))


def compute_thinning_stats(blocks: Blocks, lanes: DataFrame) -> DataFrame:
    """Compute kept-sample counts by reason, and the resulting error, per signal and threshold."""
    schema = from_arrow_schema(tasks.STATS_SCHEMA)
    sum_cols = [
        name for name in schema.names if name.startswith("n_") or name == "error_sum"
    ]
    return (
        _process_blocks(blocks, lanes, tasks.tallies, schema)
        .groupBy(*SIGNAL_KEY, "signal_no", "threshold")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("max_error").alias("max_error"),
        )
    )


def apply_publish_policy(
    samples: DataFrame,
    settings: DataFrame,
    warmup: int = WARMUP_SAMPLES,
    heartbeat: int = HEARTBEAT,
) -> DataFrame:
    """Apply the full policy in time order and return the published samples with their `reason`."""
    blocks = split_into_blocks(samples, settings)
    lanes = make_policy_lanes(blocks.signals, warmup, heartbeat)
    # Spark also applies the limit before the shuffle, so each task sends only a few rows.
    window = Window.partitionBy(*SIGNAL_KEY).orderBy("ts", "seq")
    warmup_ends = materialize(
        filter_configured_samples(samples, settings.where("publish_all"))
        .withColumn("place", F.row_number().over(window))
        .where(F.col("place") <= warmup)
        .groupBy(SIGNAL_KEY)
        .agg(F.max(F.struct("ts", "seq")).alias("warmup_end"))
    )
    is_warming_up = F.struct("ts", "seq") <= F.col("warmup_end")
    reason = F.when(is_warming_up, "warmup").otherwise(F.col("reason"))
    published = publish(blocks, lanes).join(warmup_ends, SIGNAL_KEY, "left")
    return published.select(*SAMPLE_COLUMNS, reason.alias("reason"))


def apply_deadband(samples: DataFrame, threshold: float) -> DataFrame:
    """Keep finite samples whose relative change from the last kept sample reaches `threshold`."""
    blocks = split_into_blocks(samples.where(is_finite("value")))
    lanes = make_lanes(blocks.signals, threshold=threshold)
    return thin(blocks, lanes).select(*SAMPLE_COLUMNS, "previous_kept")


def apply_heartbeat(samples: DataFrame, interval: int = HEARTBEAT) -> DataFrame:
    """Keep samples that are at least `interval` microseconds after the last kept sample."""
    blocks = split_into_blocks(samples)
    lanes = make_lanes(blocks.signals, heartbeat_us=interval)
    return thin(blocks, lanes).select(*SAMPLE_COLUMNS, "n_skipped")


def detect_status_changes(samples: DataFrame, settings: DataFrame) -> DataFrame:
    """Return status samples that differ from the previous one. Null and NaN always differ."""
    with_previous = ordered.apply_sliced_window(
        filter_configured_samples(samples, settings.where("is_run_status")),
        keys=SIGNAL_KEY,
        order=["ts", "seq"],
        slice_no=ordered.time_slice(),
        previous=ordered.previous_row("value", "ts"),
    )
    is_unchanged = (F.col("value") == F.col("previous.value")) & ~F.isnan("value")
    return with_previous.where(~F.coalesce(is_unchanged, F.lit(False))).select(
        *SAMPLE_COLUMNS,
        F.col("previous.value").alias("previous_value"),
        F.col("previous.ts").alias("previous_ts"),
    )
