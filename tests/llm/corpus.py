"""Helpers for building small test corpora. All words are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\u00a0",
    "a",
    "\0",
    "\ufeff😀 é",
    "x" * 3000,
]

_SYLLABLES = "ka lo mi ne su ta ri vo en al ün ço".split()


def random_words(rng: Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def documents_from_rows(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    columns = "doc_id", "text", "source"
    records = (
        dict(zip(columns, row), n_chars=None if row[1] is None else len(row[1]))
        for row in rows
    )
    return create_df(records, SCHEMA)


def documents_from_texts(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return documents_from_rows(enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("clutter") for name in (*names, "a.b")})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
