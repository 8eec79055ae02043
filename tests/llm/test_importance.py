"""Test that importance resampling separates held-out text by quality and samples by weight."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalmill.llm import importance
from signalmill.llm.arrays import Lists
from signalmill.llm.queries import (
    importance_sample,
    read_documents,
    read_high_quality_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    get_executed_plan,
    random_text,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def ngrams(text):
    word_chars = r"A-Za-z0-9\x80-\U0010ffff"
    tokens = re.findall(rf"[{word_chars}]+|[^{word_chars} \t-\r]+", text or "")
    return [
        *tokens,
        *("stutter!" if a == b else (a, b) for a, b in zip([None, *tokens], tokens)),
    ]


def test_weights_match_unigram_and_bigram_reference():
    texts = [
        "the cat, the hat.",
        "the cat sat",
        "buy buy buy now!!",
        "the cat " * 200,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents_from_texts(texts).repartition(3)
    models = importance.fit_models(docs, docs.filter("doc_id < 2"))

    raw_counts, target_counts = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    target_ratio = target_counts.total() / raw_counts.total()

    def expected_log_weight(grams):
        total = sum(
            math.log(
                (target_counts[gram] + 10) / (raw_counts[gram] * target_ratio + 10)
            )
            for gram in grams
        )
        return (
            pytest.approx(total / max(len(grams) / 256, 1), abs=1e-4) if grams else None
        )

    expected = [
        (doc_id, expected_log_weight(ngrams(text))) for doc_id, text in enumerate(texts)
    ]
    assert (
        to_sorted_tuples(importance.compute_importance_weights(docs, models))
        == expected
    )


def test_ngram_hashes_are_independent_of_other_texts_in_batch():
    texts = ["a b", "", "b", "b a!"]
    batch_hashes = importance.hash_ngrams(Lists.from_arrow(pa.array(texts)), 1000)
    for i, text in enumerate(texts):
        single_hashes = importance.hash_ngrams(Lists.from_arrow(pa.array([text])), 1000)
        assert np.array_equal(batch_hashes[i], single_hashes[0])


def test_gumbel_top_k_samples_k_rows_proportional_to_weight(spark):
    weights = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_ids = to_sorted_tuples(
        importance.gumbel_top_k(weights, k=1000).filter("kept"), "doc_id"
    )
    assert (
        len(sampled_ids) == 1000
        and 700 < sum(doc_id % 2 for (doc_id,) in sampled_ids) < 790
    )
    repartitioned_sample = importance.gumbel_top_k(
        weights.repartition(7), k=1000
    ).filter("kept")
    assert to_sorted_tuples(repartitioned_sample, "doc_id") == sampled_ids


def test_sampling_separates_held_out_documents_by_quality(spark, medium_data):
    docs = read_documents(spark, medium_data)
    is_held_out = F.col("doc_id") % 3 == 0
    models = importance.fit_models(
        docs, read_high_quality_ids(spark, medium_data).filter(~is_held_out)
    )
    labels = spark.read.parquet(f"{medium_data}/labels.parquet").filter(is_held_out)
    labeled_df = importance.gumbel_top_k(
        importance.compute_importance_weights(docs, models)
    ).join(labels, "doc_id")
    keep_rates = dict(
        to_sorted_tuples(
            labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_resample_preserves_columns_and_treats_duplicates_consistently():
    rng = Random(1)
    good_rows = [(n, random_text(rng, 200)) for n in range(30)]
    edge_case_rows = [good_rows[0], (None, random_text(rng, 200)), (40, None), (41, "")]
    spam_rows = [(50 + n, "$$$ win! " * 200) for n in range(5)]
    docs = with_conflicting_columns(
        documents_from_rows(good_rows + edge_case_rows + spam_rows),
        "log_weight",
        "is_target",
        "kept",
    )
    sample = importance.resample(
        docs, importance.fit_models(docs, documents_from_rows(good_rows[:15] * 2))
    )

    assert sample.columns == docs.columns and "Exchange" not in get_executed_plan(
        sample
    )
    assert Counter(row[0] for row in to_sorted_tuples(sample)) == Counter(
        [*range(30), 0, None]
    )


def test_resample_handles_empty_input_and_keeps_all_rows_for_empty_target():
    empty_df = documents_from_texts([])
    docs = documents_from_texts(["a", "b c"])
    assert importance.resample(
        empty_df, importance.fit_models(empty_df, docs)
    ).isEmpty()
    assert importance.resample(docs, importance.fit_models(docs, empty_df)).count() == 2


def test_importance_sample_returns_one_row_per_document(spark, small_data):
    result_df = importance_sample(spark, small_data)
    assert to_sorted_tuples(result_df, "doc_id") == to_sorted_tuples(
        read_documents(spark, small_data), "doc_id"
    )
