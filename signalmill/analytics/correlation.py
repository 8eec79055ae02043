"""Correlation analysis between the signals of each controller."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.aggregates import comparable_mean
from signalmill.functions.columns import floor_div
from signalmill.functions.values import is_valid
from signalmill.model import SECOND

BUCKET_WIDTH = 10 * SECOND
MIN_COMMON_BUCKETS = 10

_BUCKETS_PER_BLOCK = 8640
_PAIR_BATCH_SIZE = 500
_PAIR_KEY = ["controller", "code_a", "code_b"]
_MOMENTS_SCHEMA = (
    "controller string, code_a string, code_b string, n bigint, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def _compute_block_moments(bucket_means: DataFrame) -> DataFrame:
    """Compute moments for each code pair per block (a bounded range of a controller's buckets).

    Each block is pivoted to a code-by-bucket matrix to avoid creating a row per bucket and pair.
    """

    def compute_moments(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
        both_present = ~np.isnan(a) & ~np.isnan(b)
        moments = {"n": both_present.sum(axis=1)}
        centred = {}
        for side, values in (("a", a), ("b", b)):
            mean = values.mean(axis=1, where=both_present)
            centred[side] = np.where(both_present, values - mean[:, None], 0)
            moments[f"mean_{side}"] = mean
            moments[f"squares_{side}"] = (centred[side] ** 2).sum(axis=1)
            moments[f"low_{side}"] = values.min(
                axis=1, where=both_present, initial=np.inf
            )
            moments[f"high_{side}"] = values.max(
                axis=1, where=both_present, initial=-np.inf
            )
        return moments | {"products": (centred["a"] * centred["b"]).sum(axis=1)}

    def compute_pairwise_moments(block: pa.Table) -> pa.Table:
        codes = pc.unique(block["code"]).sort()
        buckets = pc.unique(block["bucket"])
        matrix = np.full((len(codes), len(buckets)), np.nan)
        indices = pc.index_in(block["code"], codes), pc.index_in(
            block["bucket"], buckets
        )
        matrix[indices] = block["mean"]
        present = np.isfinite(matrix).astype(np.float32)
        pairs = np.argwhere(np.triu(present @ present.T, 1))
        batch_results = []
        for batch in np.array_split(pairs, 1 + len(pairs) // _PAIR_BATCH_SIZE):
            a, b = batch.T
            controller = pa.repeat(block["controller"][0], len(batch))
            key_cols = {
                "controller": controller,
                "code_a": codes.take(a),
                "code_b": codes.take(b),
            }
            batch_results.append(
                pa.table(key_cols | compute_moments(matrix[a], matrix[b]))
            )
        return pa.concat_tables(batch_results)

    blocks = bucket_means.withColumn(
        "tile", floor_div(F.col("bucket"), _BUCKETS_PER_BLOCK)
    )
    return blocks.groupBy("controller", "tile").applyInArrow(
        compute_pairwise_moments, _MOMENTS_SCHEMA
    )


def compute_pairwise_correlations(
    readings: DataFrame,
    width_us: int = BUCKET_WIDTH,
    min_buckets: int = MIN_COMMON_BUCKETS,
) -> DataFrame:
    """Compute the Pearson correlation of each controller's code pairs over their shared buckets.

    The result is null if either code is constant over those buckets. Block moments are centred on
    their own means and then merged (Chan, Golub and LeVeque, 1979), which is numerically stable
    for large counters with small increments.
    """
    bucket_means = (
        readings.filter(is_valid())
        .groupBy(
            "controller",
            "code",
            floor_div(F.unix_micros("ts"), width_us).alias("bucket"),
        )
        .agg(comparable_mean().alias("mean"))
    )
    n = F.col("n")
    pair_window = Window.partitionBy(_PAIR_KEY)

    def offset_from_pooled_mean(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def centred_norm(side: str) -> Column:
        sum_squares = F.sum(F.col(f"squares_{side}") + n * F.col(f"shift_{side}") ** 2)
        return F.when(F.min(f"low_{side}") < F.max(f"high_{side}"), F.sqrt(sum_squares))

    sum_products = F.sum(F.col("products") + n * F.col("shift_a") * F.col("shift_b"))
    coefficient = F.try_divide(sum_products, centred_norm("a") * centred_norm("b"))
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return (
        _compute_block_moments(bucket_means)
        .withColumns(
            {
                "shift_a": offset_from_pooled_mean("a"),
                "shift_b": offset_from_pooled_mean("b"),
            }
        )
        .groupBy(_PAIR_KEY)
        .agg(F.sum(n).alias("n_buckets"), clamped.alias("correlation"))
        .filter(F.col("n_buckets") >= min_buckets)
    )


def find_correlated_groups(
    readings: DataFrame, min_correlation: float = 0.9
) -> DataFrame:
    """Assign each code to its connected component in the graph of strong correlations.

    Each controller's graph has one node per code regardless of history length, so it fits in a
    single task.
    """

    def find_connected_components(
        node_table: pa.Table, edge_table: pa.Table
    ) -> pa.Table:
        component_by_code = {code: {code} for code in node_table["code"].to_pylist()}
        for code_a, code_b in zip(
            edge_table["code_a"].to_pylist(), edge_table["code_b"].to_pylist()
        ):
            if component_by_code[code_a] is not component_by_code[code_b]:
                merged = component_by_code[code_a] | component_by_code[code_b]
                component_by_code.update(dict.fromkeys(merged, merged))
        min_codes, sizes = (
            [list(map(agg_fn, component_by_code.values()))] for agg_fn in (min, len)
        )
        return node_table.append_column("group_code", min_codes).append_column(
            "group_size", sizes
        )

    nodes = readings.filter(is_valid()).select("controller", "code").distinct()
    edges = (
        compute_pairwise_correlations(readings)
        .filter(F.abs("correlation") >= min_correlation)
        .select(_PAIR_KEY)
    )
    schema = "controller string, code string, group_code string, group_size bigint"
    graphs = nodes.groupBy("controller").cogroup(edges.groupBy("controller"))
    return graphs.applyInArrow(find_connected_components, schema)
