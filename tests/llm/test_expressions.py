"""Test the shared text expressions and prefix scan against plain Python reference results."""

import re
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from signalmill.llm.expressions import find_all, redact, cumulative_sums
from signalmill.llm.prefix_scan import prefix_scan
from signalmill.operators.ordered import running_sum
from tests.llm.corpus import EDGE_CASE_TEXTS, documents_from_texts
from tests.support import create_df, to_sorted_tuples


def test_cumulative_sums_carry_across_chunk_boundaries():
    arrays = [list(range(n)) for n in (0, 1, 127, 128, 129, 256, 700)]
    df = create_df([{"numbers": numbers} for numbers in arrays], "numbers array<int>")
    actual = [row[0] for row in df.select(cumulative_sums(F.col("numbers"))).collect()]
    assert actual == [list(accumulate(numbers)) for numbers in arrays]


def test_find_all_returns_code_point_offsets():
    texts = [*EDGE_CASE_TEXTS, "ab", "😀ab😀😀abab", "b a" * 400]
    actual = (
        documents_from_texts(texts).select(find_all(F.col("text"), "ab?")).collect()
    )
    assert [list(map(tuple, row[0])) for row in actual] == [
        [(*match.span(), match[0]) for match in re.finditer("ab?", text or "")]
        for text in texts
    ]


def test_redact_merges_adjacent_and_overlapping_spans():
    cases = {
        ("😀bc\ufeffefgh", ((1, 3), (5, 6))): "😀#\ufeffe#gh",
        ("abcdefgh", ((4, 6), (0, 5), (1, 2), (6, 8))): "#",
        ("abc", ()): "abc",
        (None, ()): None,
    }
    df = create_df(
        [{"text": text, "spans": list(spans)} for text, spans in cases],
        "text string, spans array<struct<start: int, end: int>>",
    )
    actual = df.select(redact(F.col("text"), F.col("spans"), "#")).collect()
    assert [row[0] for row in actual] == list(cases.values())


def test_prefix_scan_splits_skewed_null_key_across_range_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    rows = [{"key": rng.choice([None, None, "a", "b"]), "at": i} for i in range(300)]
    df = create_df(rng.sample(rows, len(rows)), "key string, at int")
    result_df = prefix_scan(df, ["key"], ["at"], total=running_sum(F.col("at")))
    assert to_sorted_tuples(result_df, "at", "total") == [
        (i, sum(other["at"] for other in rows[: i + 1] if other["key"] == row["key"]))
        for i, row in enumerate(rows)
    ]
    assert len(result_df.inputFiles()) == 4
