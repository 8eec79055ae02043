"""Finding credentials in texts by their form and by their randomness, with built-in functions only.

Patterns find assignments to telling names, access keys and long hexadecimal numbers. Besides, every
long run of one character class is a candidate. A window slides over it, and it is a secret if the
Shannon entropy of some window is that of random characters, unless the allow-list names it.

Each row is scanned on its own, without a shuffle, so repeated rows give repeated results and an
empty table an empty one. A null or empty text has no secrets and stays as it is. Other columns
pass through, and one with the name of an added column is replaced.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.expressions import find_all, let, redact, with_text

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of keys. Random ones reach `min_bits` per character in a `window`."""

    alphabet: str
    min_bits: float
    window: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.window < 256:
            raise ValueError("a window has from 1 to 255 characters")


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Hexadecimal, base 32 or 36, and base 64 in its plain and its URL form.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, min_bits=3.1),
    CharacterClass(string.ascii_uppercase + string.digits, min_bits=3.65),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", min_bits=3.85),
)
# A candidate in which one of these is found looks random, but is no secret.
ALLOW_LIST = (
    # Placeholders, and runs along the alphabet.
    "(?i)example|sample|dummy|placeholder|abcdefgh|01234567|12345678",
    # Plain numbers, UUIDs, and the public checksums of packages.
    "^[0-9]+$",
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "^sha(1|256|384|512)-",
    # Words, and the names and paths that are made of words and short numbers.
    "^(?:[A-Z][a-z]++|[a-z]{2,}+|(?<![^/_-])(?:[A-Z]++|[a-z]?[0-9]++|[a-z])(?![^/_-])"
    "|[0-9]{1,4}+(?![^/_-])|[/_-])++$",
)
ENTROPY_KIND = "entropy"

# Entropy is kept in whole multiples of this, so no rounding error builds up along a candidate.
_BIT_UNIT = 2.0**-20
_WINDOWS_PER_CHUNK = 512


def peak_entropy(
    candidate: Column, characters: CharacterClass, enough: float = math.inf
) -> Column:
    """The greatest entropy of any window, in bits per character; null if none fits.

    The window stops sliding as soon as it has `enough` bits.

    With n(c) for the count of a character in a window of w, the entropy is log2(w) minus the sum of
    n(c) log2 n(c) over w. A step changes two counts, and so two terms of that sum, the *load*.
    The counts are the character codes of a short text, as one of those can be changed on its own.
    """
    window = characters.window
    terms = F.lit(
        [round(n * math.log2(max(n, 1)) / _BIT_UNIT) for n in range(window + 2)]
    )

    def state(counts: Column, load: Column, least_load: Column) -> Column:
        loads = load.cast("bigint").alias("load"), least_load.cast("bigint").alias(
            "least_load"
        )
        return F.struct(counts.alias("counts"), *loads)

    def peak_of(reached: Column) -> Column:
        return math.log2(window) - reached["least_load"] * _BIT_UNIT / window

    def change_count(old: Column, code: Column, step: int) -> Column:
        def changed(n: Column) -> Column:
            counts = F.overlay(old["counts"], F.char(n + step), code, 1)
            load = old["load"] + F.get(terms, n + step) - F.get(terms, n)
            return state(counts, load, old["least_load"])

        count = F.ascii(F.substring(old["counts"], code, 1))
        return F.when(code.isNull(), old).otherwise(let(count, changed))

    def slide(codes: Column) -> Column:
        def step(old: Column, position: Column) -> Column:
            def note_load(new: Column) -> Column:
                if_full = F.when(position >= window - 1, new["load"])
                return state(
                    new["counts"], new["load"], F.least(new["least_load"], if_full)
                )

            shrunk = change_count(old, F.get(codes, position - window), -1)
            moved = let(
                shrunk, lambda fewer: change_count(fewer, F.get(codes, position), 1)
            )
            return F.when(peak_of(old) >= enough, old).otherwise(let(moved, note_load))

        empty = state(F.lit("\0" * len(characters.alphabet)), F.lit(0), F.lit(None))
        return F.aggregate(
            F.transform(codes, lambda _, position: position), empty, step
        )

    alphabet = F.lit(characters.alphabet)
    codes = F.transform(
        F.split(candidate, ""), lambda letter: F.position(letter, alphabet)
    )
    return peak_of(let(codes, slide))


def has_high_entropy_window(candidate: Column, characters: CharacterClass) -> Column:
    """Whether any window of a candidate reaches the `min_bits` of its class.

    The candidate is cut into stretches that overlap, so that every window lies in one of them. Only
    one at a time is taken apart into characters, and none after the first find.
    """
    window = characters.window
    enough = characters.min_bits
    step = _WINDOWS_PER_CHUNK
    overlapping = f"(?=(.{{{window},{window + step - 1}}})).{{1,{step}}}"
    stretches = F.array_distinct(F.regexp_extract_all(candidate, F.lit(overlapping), 1))
    return F.exists(
        stretches, lambda stretch: peak_entropy(stretch, characters, enough) >= enough
    )


def _build_run_pattern(alphabet: str, length: int) -> str:
    member = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{member}){member}{{{length},}}"


def _find_rule_matches(text: Column, rule: Rule) -> Column:
    def is_long_enough(found: Column) -> Column:
        part = F.regexp_extract(found["match"], rule.pattern, rule.group)
        return F.length(part) >= rule.min_length

    return F.filter(find_all(text, rule.pattern), is_long_enough)


def _find_high_entropy_matches(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def random_runs(characters: CharacterClass) -> Column:
        def is_secret(found: Column) -> Column:
            is_allowed = F.lit(False)
            for pattern in allow_list:
                is_allowed |= found["match"].rlike(pattern)
            return ~is_allowed & has_high_entropy_window(found["match"], characters)

        return F.filter(
            find_all(text, _build_run_pattern(characters.alphabet, characters.window)),
            is_secret,
        )

    # Most texts have no candidate of any class, which one scan can tell.
    any_run = _build_run_pattern(
        "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    return F.when(text.rlike(any_run), F.concat(*map(random_runs, classes))).otherwise(
        F.array()
    )


def secret_spans(
    text: Column,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The spans of a text's secrets by start, then in the order of `rules`, with `entropy` last.

    The allow-list suppresses only what entropy finds; the matches of a rule always count.
    """

    def ranked(found: Column, rank: int) -> Column:
        def place(one: Column) -> Column:
            start = one["start"].alias("start")
            end = one["end"].alias("end")
            return F.struct(start, F.lit(rank).alias("rank"), end)

        return F.transform(found, place)

    def span(place: Column) -> Column:
        kind = F.lit([*(rule.kind for rule in rules), ENTROPY_KIND])[
            place["rank"]
        ].alias("kind")
        return F.struct(kind, place["start"].alias("start"), place["end"].alias("end"))

    def without_repeats(places: Column) -> Column:
        return F.filter(
            places, lambda place, n: ~place.eqNullSafe(F.get(places, n - 1))
        )

    finds = [
        *(_find_rule_matches(text, rule) for rule in rules),
        _find_high_entropy_matches(text, classes, allow_list),
    ]
    places = F.sort_array(
        F.concat(*(ranked(found, rank) for rank, found in enumerate(finds)))
    )
    return F.transform(let(places, without_repeats), span)


def with_secret_spans(docs: DataFrame, **options: Sequence) -> DataFrame:
    """`docs` with the `spans` of the secrets in their `text`. Options are as in `secret_spans`."""
    return docs.withColumn("spans", secret_spans(F.col("text"), **options))


def redact_secrets(docs: DataFrame, mask: str = MASK, **options: Sequence) -> DataFrame:
    """All of `docs`, with `mask` in place of every secret in their `text`."""
    return with_text(
        docs, redact(F.col("text"), secret_spans(F.col("text"), **options), mask)
    )
