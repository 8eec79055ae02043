"""Running sums and lag functions for skewed data, where one key may hold most of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.ordered import SlicedWindowFunction, apply_sliced_window
from signalmill.workspace import materialize


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: SlicedWindowFunction
) -> DataFrame:
    """Add window `columns`, partitioned by `keys` and sorted by `order`. Keys may be null or absent.

    Rows are range-partitioned evenly, so a skewed key is spread over many tasks. Range boundaries
    come from a random sample, so the partition ids are materialized before anything depends on them.
    """
    range_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # A struct makes the join key null-safe, and the constant field allows `keys` to be empty.
    keyed_df = range_df.withColumn("_key", F.struct(F.lit(0).alias("_all"), *keys))
    result_df = apply_sliced_window(
        materialize(keyed_df), ["_key"], order, F.col("_range"), **columns
    )
    return result_df.drop("_key", "_range")
