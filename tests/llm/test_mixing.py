"""Test that mixing meets each source's exact target word count regardless of partitioning."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from signalmill.llm.mixing import (
    MixConfig,
    mix_documents,
    weights_by_name,
    allocate_words,
)
from signalmill.llm.queries import STANDARD_MIX
from tests.llm.corpus import (
    documents_from_texts,
    random_text,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

N_DOCS = {"B": 2, "a": 150, "a1": 40, "a10": 9, "é": 30, "￮": 1, "😀": 25, None: 20}


@pytest.fixture
def docs():
    rng = Random(1)
    sources = Counter(N_DOCS).elements()
    texts = [(random_text(rng, rng.randint(1, 60)), source) for source in sources]
    texts += [(None, "a"), ("", "a"), (" \n", "empty"), (random_text(rng, 5000), "a1")]
    return documents_from_rows((doc_id, *fields) for doc_id, fields in enumerate(texts))


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_allocates_words_in_key_order_until_source_budget_is_met(docs, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    allocations = allocate_words(docs.repartition(5), STANDARD_MIX)
    rows = allocations.orderBy(STANDARD_MIX.key()).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    assert len(rows) == docs.count()

    for source, target in redistributed_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        remaining, expected = int(target + 0.5), Counter()
        for row in source_rows * 3:
            expected[row.doc_id] += min(row.size, remaining)
            remaining -= min(row.size, remaining)
        assert remaining == 0 and {
            row.doc_id: row.taken for row in source_rows
        } == dict(expected)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )


def test_mixed_documents_match_allocated_word_counts(docs):
    input_df = with_conflicting_columns(
        docs, "size", "row", "epochs", "n_words", "same_source"
    )
    mixed_df = mix_documents(input_df, STANDARD_MIX)
    original_texts = dict(to_sorted_tuples(docs, "doc_id", "text"))
    assert mixed_df.columns == input_df.columns

    word_counts = Counter()
    non_null_df = mixed_df.filter(F.col("text").isNotNull())
    for doc_id, text, n_chars in to_sorted_tuples(
        non_null_df, "doc_id", "text", "n_chars"
    ):
        assert original_texts[doc_id].startswith(text) and n_chars == len(text)
        word_counts[doc_id] += len(text.split())
    assert word_counts == Counter(
        dict(to_sorted_tuples(allocate_words(docs, STANDARD_MIX), "doc_id", "taken"))
    )


def test_duplicates_split_budget_evenly_and_unlisted_sources_are_excluded():
    rows = [(None, "a b c d", "web")] * 3 + [
        (1, "a b c d", "other"),
        (2, "a b", "books"),
    ]
    config = MixConfig(
        weights_by_name({"web": 1, "books": 9}), volume=7 / 18, max_epochs=2
    )
    assert to_sorted_tuples(
        allocate_words(documents_from_rows(rows), config), "source", "taken"
    ) == [
        ("books", 4),
        ("other", 0),
        *[("web", 1)] * 3,
    ]


def test_empty_input_and_null_text_allocate_no_words():
    assert mix_documents(documents_from_texts([]), STANDARD_MIX).isEmpty()
    assert to_sorted_tuples(
        allocate_words(documents_from_texts([None]), STANDARD_MIX)
    ) == [(0, 0, 0, 0.0, 0, None)]
