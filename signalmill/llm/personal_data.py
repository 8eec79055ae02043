"""Detect and redact plain or obfuscated PII: email and IP addresses, card and phone numbers.

Each text is scanned in its original form and again after `deobfuscation`. Matches from the second
pass are mapped back to the original offsets, so redaction covers the entire obfuscated value.

Rows are scanned independently, without a shuffle, so duplicate rows give duplicate results and
empty input gives empty output. A null or empty text has no spans and is left unchanged. All scans
run in linear time. Other columns pass through, and an existing `spans` column is overwritten.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from signalmill.llm.deobfuscation import TRANSDUCERS, Transducer, normalise
from signalmill.llm.expressions import redact, with_text

KINDS = ("email", "ip", "card", "phone")
MASK = "[PERSONAL]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Domains are rare, so match them first and scan back for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost, non-overlapping matches of each kind that pass validation."""
    yield from (("email", *span) for span in _find_emails(text))
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_personal_data(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return the PII spans in `text`, sorted by start offset and then in `KINDS` order."""
    plain = set(_find_identifiers(text))
    normalised = normalise(text, transducers)
    deobfuscated = _find_identifiers(normalised.text) if normalised.text != text else []
    matches = plain | {
        (kind, *normalised.source_span(start, end)) for kind, start, end in deobfuscated
    }
    spans = (Span(*span, disguised=span not in plain) for span in matches)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def personal_spans(
    text: Column, transducers: Sequence[Transducer] = TRANSDUCERS
) -> Column:
    """Return a column of PII spans, marking those found only after deobfuscation as `disguised`."""
    # Every identifier contains a digit or an at sign, unless a transducer has to restore it.
    prefilter_pattern = "|".join(
        ["[0-9@]", *(transducer.cue for transducer in transducers)]
    )

    @F.arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def personal_data(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        is_candidate = pc.match_substring_regex(
            texts, prefilter_pattern, ignore_case=True
        )
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            spans[row] = find_personal_data(texts[row].as_py(), transducers)
        return pa.array(spans, _SPAN_LIST_TYPE)

    return personal_data(F.make_valid_utf8(text))


def with_personal_spans(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Add a `spans` column locating the PII in `text`."""
    return docs.withColumn("spans", personal_spans(F.col("text"), transducers))


def redact_personal_data(
    docs: DataFrame, mask: str = MASK, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Replace the PII in `text` with `mask`, keeping all rows."""
    return with_text(
        docs, redact(F.col("text"), personal_spans(F.col("text"), transducers), mask)
    )
