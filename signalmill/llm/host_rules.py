"""Document quality rules, and rejection of hosts whose documents mostly fail them.

The failure rate of a host with few documents is noisy, so a beta prior is fitted to the rates of
all hosts and each rate is shrunk towards the prior mean (empirical Bayes). Only built-in functions
are used, and only a few numbers per document are shuffled.

Null or empty text has no words and fails as too short. A document with a null host is evaluated on
its text alone. Duplicate rows are each counted and returned, and a null `doc_id` passes through.
Empty input yields an empty result. Other columns are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import ColumnOrName, as_column
from signalmill.llm.expressions import WORD_PATTERN, let, split_words
from signalmill.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Bounds on the prior strength (in documents), which is estimated from the between-host variance.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the failure rate threshold for rejecting a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 70
    max_host_failure_rate: float = 0.5

    def is_short_or_repetitive(self) -> Column:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def is_cluttered(self) -> Column:
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * F.col(
            "word_chars"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return too_many_symbols | too_many_dup_lines


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, equivalent to `strength` documents failing at rate `mean`."""

    mean: float
    strength: float


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose `key` occurs more than once. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Integers sort much faster than strings, so n-grams are prefiltered by hash, with the hash and
    position packed into one long. Only the few remaining candidates are compared exactly.
    """

    def pack_hash_and_position(word: Column, i: Column) -> Column:
        ngram = word, *(F.get(words, i + offset) for offset in range(1, WINDOW_WORDS))
        return F.shiftleft(F.xxhash64(*ngram), 32) + i

    def get_ngram_and_position(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return F.struct(ngram.alias("window"), start.alias("first"))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(start_words, pack_hash_and_position), lambda x: F.shiftright(x, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, get_ngram_and_position), lambda x: x["window"]
    )
    offsets = range(WINDOW_WORDS)
    positions = F.transform(
        duplicates, lambda x: F.array(*(x["first"] + offset for offset in offsets))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    The fields are `n_words`, `word_chars` (characters in words), `n_symbols`, `n_lines` (non-blank
    lines), `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words`.
    """

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.coalesce(
                F.regexp_count(text, F.lit(SYMBOL_PATTERN)), F.lit(0)
            ),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_lines = F.split(F.coalesce(text, F.lit("")), "\n")
    non_blank_lines = F.filter(all_lines, lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host `n_failed` and `n_docs` counts by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the fit. Sampling variance is
    subtracted; if no variance remains, the hosts are homogeneous and the prior has maximum strength.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_size = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_DOCS)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_DOCS
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS))


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate the `failed` flags by `host` into counts, `host_rate` and `host_rejected`.

    A host is rejected if its posterior failure rate exceeds `max_failure_rate` and is more than
    two standard deviations above the prior mean.
    """
    host_counts = materialize(
        doc_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    prior = fit_prior(host_counts)
    posterior_strength = F.col("n_docs") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > max_failure_rate) & (rate - 2 * stddev > prior.mean)
    return host_counts.withColumns({"host_rate": rate, "host_rejected": is_rejected})


def evaluate_documents(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics`, and document- and host-level quality results.

    `failed` is true if the document is `short_or_repetitive` or has too many symbols or duplicate
    lines. `kept` is true if it has not failed and its `host` is not rejected.
    """
    counts = F.inline(F.array(text_statistics(F.col("text"))))
    doc_results = materialize(
        docs.select("doc_id", as_column(host).alias("host"), counts)
        .withColumn("short_or_repetitive", rules.is_short_or_repetitive())
        .withColumn("failed", F.col("short_or_repetitive") | rules.is_cluttered())
    )
    host_results = evaluate_hosts(doc_results, rules.max_host_failure_rate)
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return doc_results.join(host_results, "host", "left").select(
        *doc_results.columns,
        "host_rate",
        is_rejected.alias("host_rejected"),
        (~F.col("failed") & ~is_rejected).alias("kept"),
    )
