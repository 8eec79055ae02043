"""Connected components, of a table of links and of the links within one task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.workspace import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the components of each pair of nodes. `roots` holds the least node of each one's."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((higher := roots[roots]) != roots).any():
            roots[:] = higher


def connected_components(links: DataFrame) -> DataFrame:
    """Each `node` of a table of id pairs with its `component`, the least id that it can reach.

    Those least ids get no row themselves. In each round, a node's link to its least neighbour
    skips one step ahead, and its other links move to that neighbour (algorithm A of Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The number of links
    never grows, and no task gathers the neighbours of a node.
    """
    links = _orient_edges(links, *links.columns)
    while not _is_star_forest(links):
        # As a table, this is broadcast if small, and otherwise a hot key in a join can be split.
        least = materialize(
            links.groupBy("node").agg(F.min("component").alias("least"))
        )
        onwards = least.select(
            F.col("node").alias("component"), F.col("least").alias("beyond")
        )
        joined = links.join(least, "node").join(onwards, "component", "left")
        start = F.coalesce(F.nullif("least", "component"), "node")
        links = _orient_edges(joined, start, F.coalesce("beyond", "component"))
    return links


def _orient_edges(rows: DataFrame, one: Column | str, other: Column | str) -> DataFrame:
    """The distinct links between two columns, from the greater id to the lesser, stored."""
    ends = F.greatest(one, other).alias("node"), F.least(one, other).alias("component")
    return materialize(rows.select(*ends).filter("node != component").distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that links to a lesser one has no other link."""
    ends = links.selectExpr(
        "stack(2, node, true, component, false) AS (id, is_greater)"
    )
    is_unsettled = (F.bool_or("is_greater") & (F.count("*") > 1)).alias("is_unsettled")
    return ends.groupBy("id").agg(is_unsettled).filter("is_unsettled").isEmpty()
