"""Column expressions over texts, made of built-in functions only.

A *span* is a struct of `kind`, `start` and `end`, in code points from 0 and without its end.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SUMS_PER_CHUNK = 128
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often a lambda in `body` reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space. Null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """`docs` with a new `text`, and with `n_chars` to match if they have that column."""
    changed = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def cumulative_sums(numbers: Column) -> Column:
    """The sums of an integer array up to each element.

    Appending to an array copies it, so short chunks are summed first, and then their totals.
    """

    def from_zero(items: Column) -> Column:
        def append(sums: Column, item: Column) -> Column:
            return F.concat(sums, F.array(F.element_at(sums, -1) + item))

        return F.aggregate(items, F.array(F.lit(0)), append)

    def within_chunks(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SUMS_PER_CHUNK))
        return F.transform(
            firsts, lambda first: from_zero(F.slice(items, first, _SUMS_PER_CHUNK))
        )

    def across_chunks(chunks: Column) -> Column:
        def shifted(sums: Column, before: Column) -> Column:
            return F.transform(
                F.slice(sums, 2, _SUMS_PER_CHUNK), lambda so_far: so_far + before
            )

        befores = from_zero(F.transform(chunks, lambda sums: F.element_at(sums, -1)))
        return F.flatten(
            F.zip_with(chunks, F.slice(befores, 1, F.size(chunks)), shifted)
        )

    return let(let(numbers, within_chunks), across_chunks)


def find_all(text: Column, pattern: str) -> Column:
    """The `start`, `end` and `match` of each leftmost, non-overlapping match. Null has none.

    The pattern must not match an empty text. Positions follow from the lengths of the matches and
    of the gaps between them, so a text without a match is scanned only once.
    """

    def located(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def locate_all(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        found = F.zip_with(matches, cumulative_sums(steps), located)
        return F.when(F.size(matches) > 0, found).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_all)


def redact(text: Column, spans: Column, mask: str) -> Column:
    """The text with `mask` for each stretch that spans cover. They may touch or overlap."""

    def gaps_between(found: Column) -> Column:
        # Nothing is covered between the n-th earliest end and the next earliest start.
        ends = F.concat(F.array(F.lit(0)), F.sort_array(found["end"]))
        starts = F.concat(F.sort_array(found["start"]), F.array(F.length(text)))
        gaps = F.zip_with(
            ends, starts, lambda a, b: F.struct(a.alias("at"), (b - a).alias("size"))
        )
        return F.filter(
            gaps, lambda gap, n: (gap["size"] > 0) | (n == 0) | (n == F.size(found))
        )

    def cut_out(wide: Column, gap: Column) -> Column:
        # With four bytes for every code point, a position is found without counting up to it.
        piece = F.substring(wide, 4 * gap["at"] + 1, 4 * gap["size"])
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")

    def masked(found: Column) -> Column:
        def pieces(wide: Column) -> Column:
            return F.transform(gaps_between(found), lambda gap: cut_out(wide, gap))

        joined = F.array_join(let(F.encode(text, "UTF-32"), pieces), mask)
        return F.when(F.size(found) > 0, joined).otherwise(text)

    return let(spans, masked)
