"""Split LSH band buckets that are oversized due to shared text, without losing any similar pair.

Among the members of oversized buckets, a shingle is *rare* if the nodes containing it fit in one
block. Those nodes form a *sub-bucket*, shared by all shingles with the same node set. Each member
orders its groups by size: sub-buckets first, then oversized buckets. Two members share no shingles
from the sub-buckets that precede their first common group. A member therefore only needs to stay
in its groups while its remaining shingles could still meet the similarity threshold. This is the
prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007.

A page with site boilerplate is thus dropped from the site's buckets and compared only with its
own revisions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.workspace import materialize


def split_oversized_buckets(
    members: DataFrame, shingle_sets: DataFrame, percent: int, max_size: int
) -> DataFrame:
    """Return (`group`, `node`) rows in which similar members of any bucket still share a group.

    `members` has a row per `group` and `node`, with the bucket's `size` and `smallest` set size.
    `shingle_sets` has each node's `shingles` and `n_shingles`. Buckets up to `max_size` are left
    unchanged, and a node that represents multiple texts stays in all its groups.
    """
    oversized = members.filter(F.col("size") > max_size).select(
        "node", "group", "size", "smallest"
    )
    member_sets = shingle_sets.join(oversized.select("node").distinct(), "node")
    groups = oversized.unionByName(
        _build_sub_buckets(member_sets, max_size), allowMissingColumns=True
    )
    groups_and_counts = groups.unionByName(
        member_sets.select("node", "n_shingles"), allowMissingColumns=True
    )

    node_window = Window.partitionBy("node")
    preceding_window = node_window.orderBy("size", "group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_shingles = F.max("n_shingles").over(node_window)
    # Best case: a match has all remaining shingles and just enough others to reach the minimum size.
    min_set_size = F.coalesce("smallest", F.min("smallest").over(node_window))
    max_overlap = n_shingles - F.zeroifnull(F.sum("count").over(preceding_window))
    min_union = n_shingles + F.greatest(min_set_size, max_overlap) - max_overlap
    should_keep = (100 * max_overlap >= percent * min_union) | (
        F.count("n_shingles").over(node_window) > 1
    )
    candidates = materialize(
        groups_and_counts.withColumn("stays", should_keep)
        .filter("stays AND size > 1")
        .select("group", "node")
    )
    return (
        members.filter(F.col("size") <= max_size)
        .select("group", "node")
        .union(candidates)
    )


def _build_sub_buckets(shingle_sets: DataFrame, max_size: int) -> DataFrame:
    """Return a row per `node` and sub-bucket (`group`), with its `size` and shingle `count`.

    Frequent shingles are found by partial aggregation and excluded, so no window partition exceeds
    `max_size` rows.
    """
    node_shingles = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    # Materialize so that Spark can broadcast this if small, or else split skewed join keys.
    # Skew handling only applies if the next step does not rely on the join's output partitioning.
    frequent_shingles = materialize(
        node_shingles.groupBy("shingle").count().filter(F.col("count") > max_size)
    )
    shingle_window = Window.partitionBy(F.bitwise_not("shingle"))
    group_id = F.xxhash64(
        F.min("node").over(shingle_window),
        F.bit_xor(F.xxhash64("node")).over(shingle_window),
    )
    return (
        node_shingles.join(frequent_shingles, "shingle", "left_anti")
        .select(
            "node",
            group_id.alias("group"),
            F.count("*").over(shingle_window).alias("size"),
        )
        .groupBy("node", "group", "size")
        .count()
    )
