"""Window functions for skewed keys whose history is too large for one task.

A window partitioned by signal sends the entire history of the largest signal through one task.
These operators partition by key *and* slice, where slices are consecutive ranges of the sort order.
Data is shared between slices in one of two ways:

* `apply_sliced_window` passes one summary row per slice, for unbounded lookups;
* `with_overlap` copies the rows near a slice boundary, for time-bounded lookups.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalmill.functions.columns import floor_div
from signalmill.model import MINUTE

# A signal that is polled every 50 ms has 18,000 samples in a slice.
SLICE_WIDTH = 15 * MINUTE
ROWS_PER_RANGE_SLICE = 5_000_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`.

    Spark also applies the limit before the shuffle, so each task sends only one row of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def time_slice(ts: str = "ts", width: int = SLICE_WIDTH) -> Column:
    """Return the index of the slice containing `ts`, for slices of `width` microseconds."""
    return floor_div(F.unix_micros(ts), width)


def compute_slice_boundaries(
    df: DataFrame, order_col: str, n_slices: int | None = None
) -> list[int]:
    """Return ascending boundaries that split an integer column into slices of similar row count.

    The boundaries are quantiles, so gaps in a sequence number do not matter. The default is one
    slice per core, plus one for every `ROWS_PER_RANGE_SLICE` rows.
    """
    if n_slices is None:
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_slices = n_cores + df.count() // ROWS_PER_RANGE_SLICE
    if n_slices < 2:
        return []
    probabilities = [i / n_slices for i in range(1, n_slices)]
    quantiles = df.approxQuantile(
        order_col, probabilities, relativeError=0.1 / n_slices
    )
    return sorted({int(quantile) for quantile in quantiles})


def with_range_slices(
    df: DataFrame, order_col: str, cuts: Sequence[int], name: str
) -> DataFrame:
    """Bucketize `order_col` at the boundaries in `cuts`; add the zero-based index as `name`."""
    if not cuts:
        return df.withColumn(name, F.lit(0))
    splits = sorted({-math.inf, *(cut + 0.5 for cut in cuts), math.inf})
    sliced = Bucketizer(splits=splits, inputCol=order_col, outputCol=name).transform(df)
    return sliced.withColumn(name, F.col(name).cast("int"))


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice."""

    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    within: Callable[[Column, WindowSpec], Column]


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Build a sliced `lag` over a struct of `columns`; null for a key's first row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        summary=lambda order: F.max_by(row, order),
        across=lambda summary, window: F.lag(summary).over(window),
        within=lambda carry, window: F.coalesce(F.lag(row).over(window), carry),
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Build a sliced `lead` over a struct of `columns`; null for a key's last row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        summary=lambda order: F.min_by(row, order),
        across=lambda summary, window: F.lead(summary).over(window),
        within=lambda carry, window: F.coalesce(F.lead(row).over(window), carry),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Build a cumulative sum of `value`, up to and including the current row."""
    return SlicedWindowFunction(
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        within=lambda carry, window: (
            F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME))
            + F.zeroifnull(carry)
        ),
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Build a cumulative maximum including the current row; null until a `value` is non-null."""
    return SlicedWindowFunction(
        summary=lambda order: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        within=lambda carry, window: F.greatest(
            F.max(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)), carry
        ),
    )


def key_total(value: Column) -> SlicedWindowFunction:
    """Build a sum of `value` over all rows with the same key."""
    return SlicedWindowFunction(
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        within=lambda carry, window: carry,
    )


def apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_no: Column,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add a column per window function, over `keys` ordered by `order`, computed slice by slice.

    `slice_no` must be non-decreasing in `order`, and the keys must not be null. The rows are
    shuffled once; only one summary row per slice passes through a window over the entire key.
    """
    sliced = df.withColumn("_slice", slice_no)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    carry_funcs = {f"_carried_{name}": func for name, func in window_funcs.items()}
    summaries = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *(
                func.summary(F.struct(*order)).alias(name)
                for name, func in carry_funcs.items()
            )
        )
        .withColumns(
            {
                name: func.across(F.col(name), key_window)
                for name, func in carry_funcs.items()
            }
        )
    )
    output_cols = {
        name: func.within(F.col(f"_carried_{name}"), slice_window)
        for name, func in window_funcs.items()
    }
    return (
        sliced.join(summaries, [*keys, "_slice"])
        .withColumns(output_cols)
        .drop("_slice", *carry_funcs)
    )


def with_overlap(df: DataFrame, look_back: int = 0, look_ahead: int = 0) -> DataFrame:
    """Assign rows to overlapping time slices, copying each row into every slice that needs it.

    Adds `slice_no` and `is_copy`. A window partitioned by key and `slice_no` then covers at least
    `look_back` microseconds before and `look_ahead` after every row that is not a copy.
    """
    micros = F.unix_micros("ts")
    target_slices = F.sequence(
        floor_div(micros - look_ahead, SLICE_WIDTH),
        floor_div(micros + look_back, SLICE_WIDTH),
    )
    return df.withColumn("slice_no", F.explode(target_slices)).withColumn(
        "is_copy", F.col("slice_no") != time_slice()
    )


def _build_global_slices(
    df: DataFrame, order_col: str, summary: Column, combine: Callable[[int, int], int]
) -> tuple[DataFrame, WindowSpec, Column]:
    """Slice by `order_col`; return the rows, their window and the aggregate of preceding slices.

    Collects two numbers per slice to the driver and creates one partition per slice.
    """
    cuts = compute_slice_boundaries(df, order_col)
    sliced = with_range_slices(df, order_col, cuts, "_slice")
    summaries = dict(sliced.groupBy("_slice").agg(summary).collect())
    carry_literals, acc = [], None
    for slice_no in range(len(cuts) + 1):
        carry_literals.append("NULL" if acc is None else str(acc))
        if slice_no in summaries:
            acc = (
                summaries[slice_no]
                if acc is None
                else combine(acc, summaries[slice_no])
            )
    carry = F.expr(f"CAST(array({', '.join(carry_literals)}) AS array<bigint>)[_slice]")
    repartitioned = sliced.repartitionById(len(cuts) + 1, "_slice")
    return repartitioned, Window.partitionBy("_slice").orderBy(order_col), carry


def with_rank(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Add a global one-based rank by a unique integer column. The input is read three times."""
    sliced, window, offset = _build_global_slices(
        df, order_col, F.count("*"), operator.add
    )
    rank = F.row_number().over(window) + F.zeroifnull(offset)
    return sliced.withColumn(name, rank).drop("_slice")


def with_preceding_max(
    df: DataFrame, order_col: str, value: Column, name: str
) -> DataFrame:
    """Add the maximum integer `value` over all rows with a lower `order_col`, or null if none."""
    sliced, window, carry = _build_global_slices(df, order_col, F.max(value), max)
    preceding_max = F.greatest(
        F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)), carry
    )
    return sliced.withColumn(name, preceding_max).drop("_slice")
