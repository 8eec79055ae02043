"""Test PII detection against reference regexes and on obfuscated text. All PII is synthetic."""

import hashlib
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmill.llm.deobfuscation import normalise
from signalmill.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    with_personal_spans,
)
from signalmill.llm.queries import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

OBFUSCATED_PII = {
    "ann [at] mail [dot] example (DOT) org": "email",
    "ann dot lee at example dot org": "email",
    "ann{@}example[.]org": "email",
    "ann @ example.org": "email",
    "ann_at_example_dot_org": "email",
    "ann AT example.org": "email",
    "ann.lee7 at mail.example.org": "email",
    "ann dot lee at example.org": "email",
    "ａｎｎ＠ехаmрlе．org": "email",
    "a\u200bnn@exa\u00admple\u200d.org": "email",
    "one nine two dot zero dot two dot Seven": "ip",
    "192[.]0[.]2[.]7": "ip",
    "١٩٢.٠.٢.٧": "ip",
    "four one one one 1111-1111 𝟏𝟏𝟏𝟏": "card",
    "plus one (202) five-five-five, zero one four three": "phone",
}


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    weighted_digits = (
        2 * n - 9 * (n > 4) if i % 2 else n for i, n in enumerate(digits[::-1])
    )
    return sum(weighted_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 11 < len(extract_digits(text)) < 20
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "@",
    "a.b",
    ".",
    "0",
    "255.",
    "256",
    "0000",
    " ",
    "-",
    "+1",
    "(",
    "é",
    "one",
    "[at]",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "1.2.3", "0000 0000", "\u200b", " dot "]),
        max_size=30,
    )
)
def test_unobfuscated_spans_equal_validated_leftmost_regex_matches(fragments):
    text = "".join(fragments)
    expected = {
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }
    spans = find_personal_data(text)
    assert {span[:3] for span in spans if not span.disguised} == expected
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "#", "\u200b", " dot ", "ｘ", "😀"]),
        max_size=30,
    )
)
def test_unchanged_characters_map_back_to_source_offsets(fragments):
    text = "".join(fragments)
    normalised = normalise(text)
    source_spans = [
        normalised.source_span(*match.span())
        for match in re.finditer("#", normalised.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("#", text)]


def test_span_covers_full_obfuscated_value_in_source_text():
    texts = [f"😀 nine\u200b, (dot) then: {value} ; more" for value in OBFUSCATED_PII]
    rows = (
        with_personal_spans(documents_from_texts([*texts, *OBFUSCATED_PII]))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [
            (row.text[start:end], kind, is_obfuscated)
            for kind, start, end, is_obfuscated in row.spans
        ]
        for row in rows
    ]
    assert (
        actual == [[(value, kind, True)] for value, kind in OBFUSCATED_PII.items()] * 2
    )


@pytest.mark.parametrize(
    "text",
    [
        "find us at example.org",
        "one or two at noon. Then three",
        "a dot at a time",
        "Привет, мир.",
    ],
)
def test_ordinary_text_is_not_flagged_as_obfuscated_pii(text):
    assert find_personal_data(text) == []


@pytest.mark.parametrize(
    "part", ["a", "7", "7.", "a@", "+1 ", " ", "one ", "x at ", "x at y.zz."]
)
def test_long_repetitive_input_avoids_quadratic_runtime(part):
    start_time = time.process_time()
    find_personal_data(part * 100_000)
    assert time.process_time() - start_time < 10


def test_redaction_preserves_rows_and_columns():
    pii_text = "😀 ann [at] example.org, 192.0.2.7"
    docs_df = with_conflicting_columns(
        documents_from_rows([(1, pii_text), (1, pii_text), (None, ""), (3, None)]),
        "spans",
        "end",
    )
    redacted_df = redact_personal_data(docs_df, mask="?")
    assert redacted_df.columns == docs_df.columns
    assert Counter(
        to_sorted_tuples(redacted_df, "doc_id", "text", "n_chars")
    ) == Counter([(1, "😀 ?, ?", 6)] * 2 + [(None, "", 0), (3, None, None)])
    assert redact_personal_data(documents_from_texts([])).isEmpty()


def test_report_hashes_unobfuscated_spans_and_lists_all_spans(spark, tmp_path):
    texts = ["b(at)c.de 1.2.3.4@example.org", *EDGE_CASE_TEXTS]
    documents_from_texts(texts).write.parquet(str(tmp_path / "documents.parquet"))
    plain_spans = "email:10:29,ip:10:17"
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert [
        row[1:] for row in to_sorted_tuples(personal_data_report(spark, str(tmp_path)))
    ] == [
        (
            1,
            1,
            0,
            0,
            hashlib.sha256(plain_spans.encode()).hexdigest(),
            f"email:0:9,{plain_spans}",
        ),
        *[(0, 0, 0, 0, empty_digest, "")] * len(EDGE_CASE_TEXTS),
    ]
