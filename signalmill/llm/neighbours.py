"""Approximate nearest neighbour search by cosine similarity, with one `prefix_forest` per shard.

Vectors are hash-partitioned into shards by id, so even many copies of one vector cause no skew.
Each query block searches every shard twice. A short first pass gives each query a lower bound on
its neighbours' similarity. The second pass ascends the trees as far as that bound requires, which
is the same depth in all shards, rather than as far as each shard's local best matches would.

Rows have a `vec_id` and an `embedding`. Rows with a null id are excluded, as are vectors that are
null, empty or zero, or that contain a null or non-finite component. Duplicate ids keep the
lexicographically smallest vector. Vectors of different dimensions are not compared. Ties go to the
smaller id. Empty input yields an empty result. Other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalmill.functions.columns import is_finite
from signalmill.llm.prefix_forest import (
    Nearest,
    PrefixForest,
    SearchConfig,
    rescale_vectors,
)
from signalmill.workspace import materialize

# Approximate number of vector components and hash strings per shard or query block.
ELEMENTS_PER_BLOCK = 2**22
MIN_SHARDS = 8

# Takes a shard and a query block and yields the matches for each query.
ShardSearch = Callable[[pa.Table, pa.Table], Iterator[Nearest]]

_COGROUP_KEY = ["n_dimensions", "shard", "block"]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
    block_numbers: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Return the nearest other `vec_id`s per `query_id`, with 1-based `rank` and cosine `score`."""
    queries = _filter_valid_vectors(queries)
    search_all_shards = _make_shard_searcher(
        _filter_valid_vectors(vectors), queries, search, block_numbers
    )
    unbounded_queries = queries.withColumn("floor", F.lit(-math.inf))
    initial_matches = search_all_shards(
        unbounded_queries, partial(_search_forest, replace(search, recall=0))
    )
    kth_matches = initial_matches.where(F.col("rank") == search.k)
    lower_bounds = materialize(
        kth_matches.selectExpr("query_id AS vec_id", "score AS floor")
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    return search_all_shards(bounded_queries, partial(_search_forest, search))


def measure_recall(
    matches: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return the recall@k of `matches` for `queries`, or 1 if there are no true neighbours.

    Every query is scored against every vector, so pass a sample of the queries for large tables.
    """
    queries = _filter_valid_vectors(queries)
    search_all_shards = _make_shard_searcher(
        _filter_valid_vectors(vectors), queries, SearchConfig(k), ELEMENTS_PER_BLOCK
    )
    retrieved = matches.select("query_id", "vec_id", F.lit(1).alias("is_listed"))
    ground_truth = search_all_shards(queries, partial(_search_brute_force, k)).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        F.coalesce(F.avg(F.zeroifnull("is_listed")), F.lit(1.0))
    ).first()[0]


def _make_shard_searcher(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig, block_numbers: int
) -> Callable[[DataFrame, ShardSearch], DataFrame]:
    """Build a function that runs each query block against every shard and ranks the matches."""
    n_shards = max(_count_required_blocks(vectors, search, block_numbers), MIN_SHARDS)
    n_blocks = max(_count_required_blocks(queries, search, block_numbers), 1)
    shards = _with_hash_partition(vectors, "shard", n_shards).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    def search_all_shards(query_df: DataFrame, search_shard: ShardSearch) -> DataFrame:
        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return _MATCH_SCHEMA.empty_table()
            ids, scores = zip(*search_shard(shard, block))
            query_ids = np.repeat(block["vec_id"].to_numpy(), list(map(len, ids)))
            return pa.table(
                [query_ids, np.concatenate(ids), np.concatenate(scores)], _MATCH_SCHEMA
            )

        blocks = _with_hash_partition(query_df, "block", n_blocks).withColumn(
            "shard", _explode_partition_ids(n_shards)
        )
        return (
            shards.groupBy(_COGROUP_KEY)
            .cogroup(blocks.groupBy(_COGROUP_KEY))
            .applyInArrow(search_cogroup, from_arrow_schema(_MATCH_SCHEMA))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= search.k)
        )

    return search_all_shards


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = F.forall("embedding", lambda component: is_finite(component))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return materialize(
        df.where(F.col("vec_id").isNotNull() & all_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("n_dimensions", F.size("embedding"))
    )


def _count_required_blocks(
    df: DataFrame, search: SearchConfig, block_numbers: int
) -> int:
    (n_elements,) = df.agg(F.sum(F.col("n_dimensions") + search.n_trees)).first()
    return math.ceil((n_elements or 0) / block_numbers)


def _with_hash_partition(df: DataFrame, col_name: str, n_partitions: int) -> DataFrame:
    return df.withColumn(
        col_name, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


def _search_forest(
    search: SearchConfig, shard: pa.Table, queries: pa.Table
) -> Iterator[Nearest]:
    forest = PrefixForest(*_extract_ids_and_vectors(shard), search)
    return forest.nearest(
        *_extract_ids_and_vectors(queries), queries["floor"].to_numpy()
    )


def _search_brute_force(
    k: int, shard: pa.Table, queries: pa.Table
) -> Iterator[Nearest]:
    (ids, vectors), (query_ids, query_vectors) = _extract_ids_and_vectors(
        shard
    ), _extract_ids_and_vectors(queries)
    vectors, norms = rescale_vectors(vectors)
    for query_id, query, norm in zip(query_ids, *rescale_vectors(query_vectors)):
        similarities = np.einsum("ij,j->i", vectors, query) / (norms * norm)
        order = np.lexsort((ids, -similarities))
        top_k = order[ids[order] != query_id][:k]
        yield ids[top_k], similarities[top_k]
