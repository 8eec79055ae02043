"""Compute exact percentiles without collecting or shuffling all the values of a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.workspace import materialize

# Bin width is about 0.4% of the magnitude, so any value range yields at most a few thousand bins.
_BINS_PER_LOG_UNIT = 256


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return 100 * rank >= percent * F.col("n")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute each of `percentiles` per key as the value at rank ceil(n * percent / 100).

    The first pass builds a coarse histogram and finds the bins containing those ranks. The second
    ranks only the distinct values in these bins. Rows are weighted by the `weight` column, if any.
    """
    numeric_value = F.col(value_col).cast("double")
    bin_no = F.floor(
        F.signum(numeric_value)
        * F.log1p(F.abs(numeric_value) * 1000)
        * _BINS_PER_LOG_UNIT
    )
    binned = df.withColumn("bin_no", bin_no)
    bin_key = [*keys, "bin_no"]
    size_agg = (F.sum(weight) if weight else F.count("*")).alias("size")
    size, count_below = F.col("size"), F.col("below")

    key_window = Window.partitionBy(*keys)
    is_target_bin = F.lit(False)
    for percent in percentiles.values():
        is_target_bin |= _reaches_percentile(
            count_below + size, percent
        ) & ~_reaches_percentile(count_below, percent)
    target_bins = materialize(
        binned.groupBy(bin_key)
        .agg(size_agg)
        .withColumn("below", F.sum(size).over(key_window.orderBy("bin_no")) - size)
        .withColumn("n", F.sum(size).over(key_window))
        .filter(is_target_bin)
        .drop("size")
    )

    percentile_aggs = [
        F.min(
            F.when(_reaches_percentile(F.col("rank"), percent), F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        binned.join(target_bins, bin_key)
        .groupBy(*bin_key, "below", "n", value_col)
        .agg(size_agg)
        .withColumn(
            "rank",
            count_below
            + F.sum(size).over(Window.partitionBy(bin_key).orderBy(value_col)),
        )
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
