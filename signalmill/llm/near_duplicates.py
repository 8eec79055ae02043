"""Near-duplicate document clustering using banded MinHash, odd sketches and exact verification.

1. A single scan computes each document's shingle set fingerprint, band keys and odd sketch.
   Documents with identical sets are deduplicated, keeping the smallest id.
2. Documents that share a band key are candidates, and only they are shingled again. A common
   passage can produce an oversized bucket, which `crowds` splits by its members' rare shingles.
3. Candidates in a bucket are compared by their odd sketches. Those that may be similar, directly or
   transitively, form a candidate cluster, whose links are then verified on the full shingle sets.

Bucket and cluster sizes are not capped; see `linking` for how large ones are split. Text that is
null or has no words has an empty set and matches nothing. A row with a null id also matches nothing
and is never kept. Duplicate rows are each reported, and different texts that share an id can be
linked through it. Empty input yields an empty result. Other columns are ignored.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.arrays import Lists
from signalmill.llm.crowds import split_oversized_buckets
from signalmill.llm.linking import Linker
from signalmill.llm.odd_sketches import SIGNATURE_SCHEMA, MinHashConfig
from signalmill.operators.ordered import first_per_key
from signalmill.workspace import materialize

BLOCK_DOCS = 256
# When sizing blocks of full shingle sets, each document counts as at least this many shingles.
_SHINGLES_PER_SLOT = 2048


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id reachable through similar documents, and the document with
    that id is kept. `block_docs` bounds the work per task and does not affect the result.
    """
    signatures = materialize(_with_signatures(docs, config))
    unique_signatures = materialize(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "bands", "sketch")
        .agg(F.min("doc_id").alias("node"))
    )
    candidates = _find_candidate_buckets(unique_signatures)
    # The text that others were copied from shares its band keys with the most documents.
    nodes = candidates.groupBy("node").agg(F.sum("size").alias("centrality"))
    node_sketches = nodes.join(
        unique_signatures.select("node", "n_shingles", "sketch"), "node"
    )
    shingle_sets = _with_shingles(node_sketches, docs, config)

    buckets = split_oversized_buckets(
        candidates, shingle_sets, config.percent, block_docs
    )
    verified = _verify_clusters(
        _cluster_by_sketch(buckets, shingle_sets, config, block_docs),
        shingle_sets,
        config,
        block_docs,
    )

    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
    )
    is_kept = F.coalesce(component == F.col("doc_id"), F.lit(False))
    component_lookup = unique_signatures.select("fingerprint", "node").join(
        verified, "node", "left"
    )
    return signatures.join(component_lookup, "fingerprint", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    kept_ids = (
        find_near_duplicates(docs, config, block_docs).filter("kept").select("doc_id")
    )
    kept_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    return first_per_key(kept_docs, ["doc_id"], ["row.text"]).select("row.*")


def _with_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    @F.arrow_udf(SIGNATURE_SCHEMA)
    def signature(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(config.signatures, Lists.from_arrow(texts).chunks()))
        )

    signatures = docs.select(
        F.col("doc_id").cast("bigint"), signature("text").alias("signature")
    )
    return signatures.select("doc_id", "signature.*")


def _find_candidate_buckets(unique_signatures: DataFrame) -> DataFrame:
    """Return each `node` in a shared bucket (`group`), with the bucket `size` and `smallest` set size."""
    members = unique_signatures.select(
        F.explode("bands").alias("group"), "node", "n_shingles"
    )
    # Materialize so the join can broadcast this if it is small, or else split skewed buckets.
    shared_buckets = materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("size"), F.min("n_shingles").alias("smallest"))
        .filter("size > 1")
    )
    return materialize(members.join(shared_buckets, "group"))


def _with_shingles(
    nodes: DataFrame, docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        chunks = map(config.shingle_sets, Lists.from_arrow(texts).chunks())
        return pa.concat_arrays([chunk.to_list_array() for chunk in chunks])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    node_texts = nodes.join(texts, "node").distinct()
    return materialize(
        node_texts.select(*nodes.columns, shingles("text").alias("shingles"))
    )


def _cluster_by_sketch(
    buckets: DataFrame, shingle_sets: DataFrame, config: MinHashConfig, block_docs: int
) -> DataFrame:
    """Return each `node` with an odd sketch match, using its cluster's smallest id as `group`."""
    linker = Linker(
        shingle_sets.select("node", "sketch"), config.sketch_test, block_docs
    )
    members = buckets.selectExpr("group", "node", "1L AS weight", "~node AS centrality")
    node = F.explode(F.array("node", "component")).alias("node")
    return (
        linker.components(members)
        .select(F.col("component").alias("group"), node)
        .distinct()
    )


def _verify_clusters(
    clusters: DataFrame, shingle_sets: DataFrame, config: MinHashConfig, block_docs: int
) -> DataFrame:
    """Return `node` and `component` for nodes linked to a smaller id by their full shingle sets."""
    payloads = shingle_sets.select("node", "sketch", "shingles")
    weight = F.greatest("n_shingles", F.lit(_SHINGLES_PER_SLOT)).alias("weight")
    members = clusters.join(shingle_sets.select("node", weight, "centrality"), "node")
    return Linker(
        payloads, config.exact_test, block_docs * _SHINGLES_PER_SLOT
    ).components(members)
