"""Queries that run the corpus operators with production settings on a data directory.

The directory holds `documents` (doc_id, text, source), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding), each as `<table>.parquet`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm import (
    host_rules,
    importance,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    secret_scan,
)
from signalmill.plans import data
from signalmill.sources.inputs import repartition_if_small

STANDARD_MIX = mixing.MixConfig(
    mixing.round_robin_weights(5, 2, 1), volume=1.0, max_epochs=3
)
# Every vector whose id is a multiple of this is a query.
QUERY_ID_STEP = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = data.table(spark, data_dir, "documents")
    return repartition_if_small(
        documents, data.table_path(data_dir, "documents"), "doc_id"
    )


def read_high_quality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        data.table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality set and flag the sampled documents."""
    docs = read_documents(spark, data_dir)
    models = importance.fit_models(docs, read_high_quality_ids(spark, data_dir))
    return importance.gumbel_top_k(importance.compute_importance_weights(docs, models))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75 percent Jaccard similarity of five-word shingles."""
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the rule matches, plus all spans."""
    spans_df = secret_scan.with_secret_spans(read_documents(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.RULES]
    return _build_span_report(
        spans_df, kinds, lambda span: span["kind"] != secret_scan.ENTROPY_KIND
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the unobfuscated matches, plus all spans."""
    spans_df = personal_data.with_personal_spans(read_documents(spark, data_dir))
    return _build_span_report(
        spans_df, personal_data.KINDS, lambda span: ~span["disguised"]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 1024-token sequences and return each piece's position."""
    sequences = packing.pack_documents(data.table(spark, data_dir, "documents"))
    return packing.list_pieces(sequences).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    vectors = data.table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.find_nearest_neighbours(vectors, queries)


def quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality rule counts and whether it and its host (`source`) pass."""
    evaluated_df = host_rules.evaluate_documents(
        read_documents(spark, data_dir), host="source"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = F.col("short_or_repetitive").alias("base_failed")
    host_cols = "host", "host_rate", "host_rejected"
    return evaluated_df.select("doc_id", *count_cols, base_failed, "kept", *host_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the standard mix."""
    return mixing.allocate_words(read_documents(spark, data_dir), STANDARD_MIX)


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", is_base)
    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
