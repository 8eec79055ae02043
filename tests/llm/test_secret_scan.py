"""Test secret scanning against a pure Python reference. All credentials are fake."""

import base64
import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from signalmill.llm import secret_scan
from signalmill.llm.queries import secret_report
from signalmill.llm.secret_scan import CHARACTER_CLASSES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    get_executed_plan,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

FAKE_SECRET = "q7Zk2Vx9LpR4mWc8Ty1Nb5Hd3"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def max_window_entropy(text, window_size):
    window_counts = (
        Counter(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    )
    entropies = (
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    )
    return max(entropies, default=None)


def find_high_entropy_strings(*texts, **options):
    rows = (
        secret_scan.with_secret_spans(documents_from_texts(texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [row.text[start:end] for kind, start, end in row.spans if kind == "entropy"]
        for row in rows
    ]


def test_report_matches_reference_patterns(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "API_key",
        "Paſſwd",
        "secret",
        '"',
        " ",
        " = ",
        ":",
        "AKIA",
        "Q2W3E4R5",
        "😀",
    ]
    fragments += ["0a1b2c3d", "\n", "token=", "to\u212aen="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefghijklmnop",
        "0a1b2c3d4e5f6a7b " * 2000,
    ]
    documents_from_texts(texts).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_counts_and_digest(text):
        spans = sorted(
            (match.start(), rank, match.end(), kind)
            for rank, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        )
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        match_counts = Counter(kind for *_, kind in spans)
        return (
            *(match_counts[kind] for kind in REFERENCE_PATTERNS),
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )

    report = to_sorted_tuples(secret_report(spark, str(tmp_path)))
    assert [row[1:5] for row in report] == list(map(compute_counts_and_digest, texts))
    assert all(any(row[column] for row in report) for column in (1, 2, 3))


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(characters):
    rng = Random(2)
    texts = [
        "".join(rng.choices(characters.alphabet[:alphabet_size], k=length))
        for alphabet_size in (1, 3, 64)
        for length in (1, 19, 20, 21, 300)
    ]
    rows = (
        documents_from_texts(texts)
        .select(secret_scan.peak_entropy(F.col("text"), characters))
        .collect()
    )
    expected = [max_window_entropy(text, characters.window) for text in texts]
    assert [row[0] for row in rows] == pytest.approx(expected, abs=1e-5)


def test_detects_single_high_entropy_window_at_any_offset_in_long_candidate():
    # Only a window of 20 distinct characters reaches this entropy threshold.
    characters = secret_scan.CharacterClass(
        CHARACTER_CLASSES[-1].alphabet, min_bits=4.3
    )
    offsets = [0, 1, *range(485, 520), *range(1000, 1030)]
    texts = [
        FAKE_SECRET[0] * prefix_length
        + FAKE_SECRET[:length]
        + FAKE_SECRET[1] * suffix_length
        for length in (20, 19)
        for prefix_length in offsets
        for suffix_length in (0, 600)
    ]
    has_high_entropy = secret_scan.has_high_entropy_window(F.col("text"), characters)
    actual = [
        row[0] for row in documents_from_texts(texts).select(has_high_entropy).collect()
    ]
    assert actual == [True] * 2 * len(offsets) + [False] * 2 * len(offsets)


def test_large_base64_blob_is_detected_as_single_secret():
    encoded = base64.b64encode(Random(4).randbytes(1_500_000)).decode()
    assert find_high_entropy_strings(
        f"data: {encoded} end", classes=CHARACTER_CLASSES[-1:]
    ) == [[encoded]]


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", *(c.alphabet for c in CHARACTER_CLASSES)]
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = Random(3)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    assert (
        sum(
            key in matches
            for key, matches in zip(keys, find_high_entropy_strings(*keys))
        )
        >= 196
    )


def test_detects_padded_key_and_ignores_benign_strings():
    padded_key = "a" * 200 + FAKE_SECRET + "a" * 200
    benign_strings = [
        "thequickbrownfxjmpsvlazydg",
        "getHighlyComplexWidgetByUniqueName2",
        "/usr/local/share/python3/my-project_v2/README",
        "3f2b8c1d-7e4a-49d6-b05c-a1e9f7d3c862",
        f"sha512-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
        "31415926535897932384626433",
    ]
    assert find_high_entropy_strings(f"é {padded_key}.", *benign_strings) == [
        [padded_key],
        *[[]] * len(benign_strings),
    ]
    assert find_high_entropy_strings(
        FAKE_SECRET, benign_strings[0], allow_list=["^q7"]
    ) == [[], benign_strings[:1]]


def test_redaction_preserves_rows_and_columns_without_python_udf_or_shuffle():
    secret_text = f"😀 password: '{FAKE_SECRET}' and {FAKE_SECRET}"
    docs_df = with_conflicting_columns(
        documents_from_rows(
            [(1, secret_text), (1, secret_text), (None, ""), (3, None)]
        ),
        "spans",
        "start",
    )
    redacted_df = secret_scan.redact_secrets(docs_df)
    expected_text = "😀 [SECRET]' and [SECRET]"
    assert redacted_df.columns == docs_df.columns
    assert Counter(
        to_sorted_tuples(redacted_df, "doc_id", "text", "n_chars")
    ) == Counter(
        [(1, expected_text, len(expected_text))] * 2 + [(None, "", 0), (3, None, None)]
    )
    non_literal_df = docs_df.sparkSession.range(1).selectExpr("string(id) AS text")
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(secret_scan.redact_secrets(non_literal_df)),
    )
    assert secret_scan.redact_secrets(documents_from_texts([])).isEmpty()
