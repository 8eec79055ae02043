"""Partition samples into blocks: contiguous ranges of one signal, each small enough for one task."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import floor_to
from signalmill.model import SIGNAL_KEY
from signalmill.workspace import materialize

# A signal's blocks are identified and ordered by their starting timestamp and seq.
BLOCK_START = ["from_us", "from_seq"]
BLOCK_KEY = ["signal_no", *BLOCK_START]
BLOCK_COLUMNS = ["seq", "ts", "value"]

# The block row limit defaults to the number of samples per core, clamped to these bounds.
MIN_BLOCK_ROWS = 100_000
MAX_BLOCK_ROWS = 500_000
BLOCK_ROWS_SETTING = "spark.signalmill.thinning.blockRows"


@dataclass(frozen=True)
class Blocks:
    """Samples keyed by `BLOCK_KEY`, with `signal_no` as the signal's surrogate key in shuffles.

    `signals` has one row per signal, with `signal_no`, `n_samples` and the latest timestamp,
    `last_us`. `whole` holds the samples of signals that fit in one block. If any signals are
    larger, `cut` holds their samples and `listing` holds the `last_us` of each of their blocks.
    `total` is the sum of all `n_samples`.
    """

    signals: DataFrame
    total: int
    by_arrival: bool
    whole: DataFrame
    cut: DataFrame | None = None
    listing: DataFrame | None = None

    def of_signals(self, selected_signals: DataFrame) -> "Blocks":
        """Return a copy with only the samples whose `signal_no` is in `selected_signals`."""
        unsplit_samples = self.whole.join(selected_signals, "signal_no", "left_semi")
        split_samples = (
            None
            if self.cut is None
            else self.cut.join(selected_signals, "signal_no", "left_semi")
        )
        return replace(self, whole=unsplit_samples, cut=split_samples)


def split_into_blocks(
    samples: DataFrame, settings: DataFrame | None = None, by_arrival: bool = False
) -> Blocks:
    """Split each signal's samples into ranges by `ts` and `seq`, or by `seq` alone if `by_arrival`.

    If `settings` is given, only its signals are included, and its columns are added to `signals`.
    """
    signal_stats = samples.groupBy(SIGNAL_KEY).agg(*_block_stats_aggs())
    if settings is not None:
        signal_stats = signal_stats.join(settings, SIGNAL_KEY)
    default_block_start = dict.fromkeys(BLOCK_START, F.lit(0).cast("bigint"))
    stats_with_ids = signal_stats.withColumn(
        "signal_no", F.monotonically_increasing_id()
    )
    signals = materialize(stats_with_ids.withColumns(default_block_start))

    def select_samples(selected_signals: DataFrame) -> DataFrame:
        return samples.join(selected_signals, SIGNAL_KEY).select(
            *BLOCK_KEY, *BLOCK_COLUMNS
        )

    total_rows, max_signal_rows = signals.agg(
        F.zeroifnull(F.sum("n_samples")), F.max("n_samples")
    ).first()
    row_limit = _get_block_row_limit(samples, total_rows)
    if not total_rows or max_signal_rows <= row_limit:
        return Blocks(signals, total_rows, by_arrival, select_samples(signals))
    within_limit = F.col("n_samples") <= row_limit
    split_samples = select_samples(signals.filter(~within_limit))
    block_stats = signals.filter(~within_limit)
    # After splitting by time, a block can only exceed the limit if its samples share one timestamp.
    for axis in ["seq"] if by_arrival else ["us", "seq"]:
        split_samples, block_stats = _split_oversized_blocks(
            split_samples, block_stats, axis, row_limit
        )
    return Blocks(
        signals,
        total_rows,
        by_arrival,
        select_samples(signals.filter(within_limit)),
        split_samples,
        block_stats,
    )


def _position_columns() -> dict[str, Column]:
    return {"us": F.unix_micros("ts"), "seq": F.col("seq")}


def _block_stats_aggs() -> list[Column]:
    aggs = [F.count("*").alias("n_samples")]
    for axis, position in _position_columns().items():
        aggs += [
            F.min(position).alias(f"first_{axis}"),
            F.max(position).alias(f"last_{axis}"),
        ]
    return aggs


def _get_block_row_limit(samples: DataFrame, total_rows: int) -> int:
    spark = samples.sparkSession
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    default = min(max(rows_per_core, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(default)))


def _split_oversized_blocks(
    samples: DataFrame, block_stats: DataFrame, axis: str, row_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split blocks above `row_limit` into equal-width ranges, repeating where skew leaves one oversized."""
    n_samples = F.col("n_samples")
    first = F.col(f"first_{axis}")
    last = F.col(f"last_{axis}")
    span = (last.cast("decimal(19,0)") - first).cast("double")
    # Target a quarter of the row limit, so ranges distribute evenly and rarely need another split.
    width = F.greatest(F.floor(span * row_limit / n_samples / 4), F.lit(1)).alias(
        "width"
    )
    start = F.greatest(first, floor_to(_position_columns()[axis], F.col("width")))
    while not (
        oversized := block_stats.filter((n_samples > row_limit) & (first < last))
    ).isEmpty():
        samples = (
            samples.join(oversized.select(*BLOCK_KEY, first, width), BLOCK_KEY, "left")
            .withColumn(f"from_{axis}", F.coalesce(start, f"from_{axis}"))
            .select(*BLOCK_KEY, *BLOCK_COLUMNS)
        )
        block_stats = materialize(samples.groupBy(BLOCK_KEY).agg(*_block_stats_aggs()))
    return samples, block_stats
