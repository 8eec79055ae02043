"""Connected components of group members under a pairwise predicate, without materializing pairs.

Pairs are compared within tasks, in *tiles* of bounded size. A task skips pairs it has already
connected and emits one edge per member, to its *anchor*: the first node in the tile it can reach.

1. A group that fits in one block is a single tile. A larger group is hash-partitioned into blocks,
   and a few *hubs* are replicated to the start of each. Densely connected members therefore get
   the same anchor at linear cost.
2. The *outliers* of a large group, whose anchor differs from the dominant one, are compared with
   all its members, block by block. The result equals an all-pairs comparison, and only outliers
   add cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.components import connected_components, union_components
from signalmill.workspace import materialize

# Takes two arrays of row indices and returns whether each pair of rows is linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_N_HUBS = 8
# Each member of a large group has one row with `large_group` set. Other rows are only edges.
_ANCHORED_SCHEMA = "node bigint, weight bigint, large_group bigint, anchor bigint"


@dataclass(frozen=True)
class Linker:
    """Links nodes using the predicate `make_test` builds from rows joined to `payloads` on `node`.

    `block_weight` is the approximate total weight of the members in a block.
    """

    payloads: DataFrame
    make_test: Callable[[pa.Table], PairPredicate]
    block_weight: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `node` and `component` of each member connected to a smaller node id.

        `members` has the long columns `group`, `node`, `weight` and `centrality`, which is used to
        select hubs. A node may belong to multiple groups.
        """
        anchored = self._anchor(self._in_blocks(members))
        large_group_members = anchored.filter(F.col("large_group").isNotNull())
        layout = self._layout(large_group_members)
        if not layout.isEmpty():
            members_with_layout = large_group_members.join(layout, "large_group")
            anchored = anchored.union(self._anchor(_across_blocks(members_with_layout)))
        return connected_components(anchored.select("node", "anchor"))

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_weight)

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        node, n_blocks = F.col("node"), F.col("n_blocks")
        hub_bucket = F.pmod(F.xxhash64(node), F.lit(_N_HUBS))
        bucket_centralities = (
            F.when(hub_bucket == i, F.col("centrality")) for i in range(_N_HUBS)
        )
        hubs = F.array(
            *(F.max_by(node, centrality) for centrality in bucket_centralities)
        )
        # Materialize so the join can broadcast this if it is small, or else split skewed groups.
        large_groups = materialize(
            members.groupBy("group")
            .agg(
                self._blocks_for(F.sum("weight")).alias("n_blocks"), hubs.alias("hubs")
            )
            .filter(n_blocks > 1)
        )
        is_hub = F.coalesce(F.array_contains("hubs", node), F.lit(False))
        primary_block = F.pmod(F.xxhash64(node, "group"), n_blocks)
        blocks = F.when(is_hub, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
            F.array(primary_block)
        )
        return (
            members.join(large_groups, "group", "left")
            .withColumn("block", F.explode(blocks))
            .select(
                F.xxhash64("group", "block").alias("tile"),
                is_hub.alias("comes_first"),
                node,
                "weight",
                F.when(F.col("block") == primary_block, F.col("group")).alias(
                    "large_group"
                ),
                node.alias("anchor"),
            )
        )

    def _layout(self, anchored: DataFrame) -> DataFrame:
        """Return the `main` anchor and main/outlier block counts per large group with outliers."""
        weight = F.col("weight")
        return materialize(
            anchored.groupBy("large_group", "anchor")
            .agg(F.sum(weight).alias("weight"))
            .groupBy("large_group")
            .agg(
                F.max_by("anchor", weight).alias("main"),
                self._blocks_for(F.max(weight)).alias("n_main"),
                self._blocks_for(F.sum(weight) - F.max(weight)).alias("n_stray"),
            )
            .filter("n_stray > 0")
        )

    def _anchor(self, tiles: DataFrame) -> DataFrame:
        make_predicate = self.make_test

        def assign_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_by_tile(batches):
                yield from _update_anchors(table, make_predicate(table)).to_batches()

        return materialize(
            tiles.join(self.payloads, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", F.desc("comes_first"), "anchor")
            .mapInArrow(assign_anchors, _ANCHORED_SCHEMA)
        )


def _across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles that pair each outlier block with every other block in its group."""
    in_main = F.col("anchor") == F.col("main")
    node_hash = F.xxhash64("node")
    n_main = F.col("n_main")
    n_outlier = F.col("n_stray")
    block = F.when(in_main, n_outlier + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_outlier)
    )
    n_partners = F.when(in_main, n_outlier).otherwise(n_outlier + n_main)
    tile = F.xxhash64(
        "large_group", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        members.withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter(F.col("partner") != block)
        .select(
            tile.alias("tile"), in_main.alias("comes_first"), "node", "weight", "anchor"
        )
        .withColumn("large_group", F.lit(None).cast("bigint"))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `tile` so that no tile is split across output tables."""
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if pending and tiles[-1] != pending[-1]["tile"][-1].as_py():
            split_index = np.searchsorted(tiles, tiles[-1])
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _update_anchors(table: pa.Table, predicate: PairPredicate) -> pa.Table:
    """Update anchors by comparing each tile's rows at increasing offsets, vectorized over tiles."""
    tiles = table["tile"].to_numpy()
    old_anchors = table["anchor"].to_numpy()
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    _, nodes = np.unique(old_anchors, return_inverse=True)
    roots = np.arange(len(table))
    active = np.arange(len(table))
    for offset in count(1):
        active = active[active + offset < tile_ends[active]]
        if not len(active):
            break
        unconnected = active[roots[nodes[active]] != roots[nodes[active + offset]]]
        linked = unconnected[predicate(unconnected, unconnected + offset)]
        union_components(roots, nodes[linked], nodes[linked + offset])

    tile_root_keys = tile_ends * len(table) + roots[nodes]
    _, first_indices, inverse = np.unique(
        tile_root_keys, return_index=True, return_inverse=True
    )
    anchors = old_anchors[first_indices[inverse]]
    anchored = table.select(["node", "weight", "large_group"]).append_column(
        "anchor", [anchors]
    )
    return anchored.filter(
        (anchors != old_anchors) | table["large_group"].is_valid().to_numpy()
    )
