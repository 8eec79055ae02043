"""Transducers that deobfuscate identifiers while tracking character offsets in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# English digit names, indexed by value.
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic and Greek letters and some punctuation, mapped to their ASCII look-alikes.
_HOMOGLYPHS = {
    "аеорсухіјѕԁһԛԝ": "aeopcyxijsdhqw",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−。": "-----.",
}
# The soft hyphen and zero-width characters.
_INVISIBLE_PATTERN = "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+"
# Any character other than ASCII and accented Latin letters.
_NON_LATIN_PATTERN = "[^\\x00-\\x7f\u00c0-\u024f]+"
# Matches a trailing name in which a letter is followed by a digit, dot or underscore.
_COMPOUND_NAME = re.compile(r"[A-Za-z](?:[._][A-Za-z0-9]++|[0-9]++)\Z")
_MAX_LOCAL_PART_LENGTH = 64


class Edit(NamedTuple):
    """A length-changing replacement: its span in the rewritten text and in the source text."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of `pattern`. Text that does not match the `cue` prefilter is unaffected.

    Both are case-insensitive. `cue` must not use lookarounds, so Arrow can run it on a whole batch.
    """

    pattern: str
    rewrite: Callable[[re.Match], str]
    cue: str

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits. Same-length rewrites map offsets one-to-one."""
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return (
            re.sub(self.pattern, replace, text, flags=re.ASCII | re.IGNORECASE),
            edits,
        )


@dataclass(frozen=True)
class NormalisedText:
    """The output of a transducer chain, with the edits made by each transducer."""

    text: str
    edits: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to its span in the original text."""
        for edits in reversed(self.edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    n_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[n_preceding - 1] if n_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position + edit.source_end - edit.end
    return source_position, source_position + 1


def _build_ascii_translation_table() -> dict[int, str]:
    """Map homoglyphs, Unicode digits, and full-width, circled or styled characters to ASCII."""
    table = {}
    for code_point in range(0xA0, 0x20000):
        normalised = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalised) == 1 and normalised.isascii():
            table[code_point] = normalised
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        table |= dict(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return table


def make_homoglyph_transducer() -> Transducer:
    """Build a transducer that replaces homoglyphs with their ASCII equivalents."""
    table = _build_ascii_translation_table()
    return Transducer(
        _NON_LATIN_PATTERN,
        lambda match: match[0].translate(table),
        cue=_NON_LATIN_PATTERN,
    )


def make_spelled_digit_transducer(words: Sequence[str] = DIGIT_WORDS) -> Transducer:
    """Build a transducer that rewrites "four one, five" as "415". `words` must be lowercase."""
    word_pattern = "|".join(map(re.escape, words))
    pattern = rf"\b({word_pattern})\b(?:(?:,? |-)(?=(?:{word_pattern})\b))?"
    return Transducer(
        pattern,
        lambda match: str(words.index(match[1].lower())),
        rf"\b(?:{word_pattern})\b",
    )


def make_at_dot_transducer() -> Transducer:
    """Build a transducer for emails like "ann [at] mail (dot) org" and "ann at mail dot org".

    A bare "at" is common in prose, so here it only matches before a host with an obfuscated dot.
    """
    opening, closing = r"[\[({<] ?", r" ?[\])}>]"
    dot = rf" ?(?:{opening}(?:dot|\.){closing}|_dot_|-dot-) ?|\b dot \b"
    at = rf" ?(?:{opening}(?:at|@){closing}|_at_) ?|\b (?:@|-at-) \b"
    bare_at = rf"\b at (?=[a-z0-9.-]++(?:{dot}))"
    prefilter = rf"{opening}(?:at|dot|\.){closing}|[ _-]dot[ _-]|_at_|-at-|@"
    return Transducer(
        f"({at}|{bare_at})|{dot}", lambda match: "@" if match[1] else ".", prefilter
    )


def make_bare_at_transducer() -> Transducer:
    """Build a transducer for emails like "ann AT mail.org" and "ann.lee at mail.org".

    The "at" must be uppercase before a lowercase host, or follow a compound name, so
    "us at mail.org" is left unchanged.
    """
    host = r"(?:[a-z0-9-]+\.)+[a-z]{2,}"

    def rewrite(match: re.Match) -> str:
        preceding_text = match.string[
            max(match.start() - _MAX_LOCAL_PART_LENGTH, 0) : match.start()
        ]
        has_case_contrast = match[0].isupper() and match[1].islower()
        return (
            "@"
            if has_case_contrast or _COMPOUND_NAME.search(preceding_text)
            else match[0]
        )

    return Transducer(rf"\b at (?=((?>{host}))(?![\w@]))", rewrite, cue=f" at {host}")


TRANSDUCERS = (
    Transducer(_INVISIBLE_PATTERN, lambda match: "", cue=_INVISIBLE_PATTERN),
    make_homoglyph_transducer(),
    make_spelled_digit_transducer(),
    Transducer(r"\bplus ?(?=[0-9])", lambda match: "+", cue="plus ?[0-9]"),
    make_at_dot_transducer(),
    make_bare_at_transducer(),
)


def normalise(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> NormalisedText:
    """Apply the transducers to `text` in order."""
    all_edits = []
    for transducer in transducers:
        text, edits = transducer.apply(text)
        all_edits.append(edits)
    return NormalisedText(text, all_edits)
