"""Mix sources to target weights with word-level precision, using only built-in functions.

Each document gets a random key from a hash of its id. A source contributes full epochs of all its
documents, then fills its remaining budget with the documents that have the lowest keys. Prefix sums
of their sizes locate the document and word at which the budget is reached. The plan only needs this
cutoff for each source, so texts are never sorted or grouped.

Sizes are word counts, and null or empty text has size 0. A null `source` or `doc_id` is treated
like any other value. Rows with duplicate ids share a key; if the cutoff falls on that key, each
contributes the same fraction, rounded down. Empty input yields an empty result. Other columns pass
through `mix_documents` regardless of their names and are ignored elsewhere.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import floor_div
from signalmill.llm.expressions import WORD_PATTERN, count_words, find_all, with_text
from signalmill.llm.prefix_scan import prefix_scan
from signalmill.operators.ordered import key_total, running_sum
from signalmill.workspace import materialize

# Adds a `weight` column to a DataFrame with one (`source`, `source_size`) row per source.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Look up weights by source name, using `default_weight` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit(float(default_weight))
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
        return sources.withColumn("weight", weight)

    return assign_weights


def round_robin_weights(*weights: float) -> Weighting:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        ranked = prefix_scan(
            flagged, [], ["is_null", "source"], rank=running_sum(F.lit(1))
        )
        weight = F.lit(list(map(float, weights)))[(F.col("rank") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus size, capped at `max_epochs` per source."""

    weighting: Weighting
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def key(self) -> Column:
        return F.xxhash64(F.lit("mix"), F.lit(self.seed), "doc_id")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `weight` and a `target` word count to each (`source`, `source_size`) row.

    Uses water-filling: budget above a source's cap is redistributed to the others by weight until
    none exceeds its cap. Each source gets either its cap or the same words per unit of weight, the
    *level*. Assuming the first n sources are saturated underestimates the level unless exactly
    those sources are, so the true level is the maximum over all n.
    """
    weight = F.col("weight")
    cap = config.max_epochs * F.col("source_size")
    weighted = materialize(config.weighting(sources))
    (corpus_size,) = weighted.agg(F.sum("source_size")).first()
    running_totals = prefix_scan(
        weighted.filter(weight > 0).withColumn("exhausted_at", cap / weight),
        keys=[],
        order=["exhausted_at", "source"],
        limits=running_sum(cap),
        weights=running_sum(weight),
        all_weights=key_total(weight),
    )
    remaining_words = config.volume * (corpus_size or 0) - (F.col("limits") - cap)
    remaining_weight = (
        F.greatest(F.col("all_weights") - F.col("weights"), F.lit(0.0)) + weight
    )
    (level,) = running_totals.agg(F.max(remaining_words / remaining_weight)).first()
    return weighted.withColumn(
        "target", F.least(cap.cast("double"), (level or 0.0) * weight)
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    )


def plan_mix(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the targets from `compute_source_targets` with the epochs and cutoff that meet them.

    `doc_sizes` has `doc_id`, `source` and `size` columns. After its full `epochs`, a source
    contributes one more copy of the documents below `cut_key`, plus `cut_words` of the `cut_size`
    words at that key. These three columns are null if full epochs meet the target.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = compute_source_targets(sources, config).withColumns(
        {"epochs": floor_div(budget, epoch_size), "rest": budget % epoch_size}
    )
    key_sizes = doc_sizes.groupBy("source", config.key().alias("cut_key")).agg(
        F.sum("size").alias("cut_size")
    )
    running_totals = prefix_scan(
        key_sizes, ["source"], ["cut_key"], so_far=running_sum(F.col("cut_size"))
    )
    cut_words = F.col("rest") - (F.col("so_far") - F.col("cut_size"))
    cutoffs = (
        _join_by_source(running_totals, budgets)
        .filter(cut_words.between(1, F.col("cut_size")))
        .select("source", "cut_key", "cut_size", cut_words.alias("cut_words"))
    )
    return materialize(_join_by_source(budgets, cutoffs))


def _join_by_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "same_source")
    join_condition = F.col("source").eqNullSafe(F.col("same_source"))
    return df.join(renamed, join_condition, "left").drop("same_source")


def _count_full_copies(config: MixConfig) -> Column:
    is_complete_at_cutoff = (config.key() == F.col("cut_key")) & (
        F.col("cut_words") == F.col("cut_size")
    )
    has_extra_copy = (config.key() < F.col("cut_key")) | is_complete_at_cutoff
    return F.col("epochs") + F.when(has_extra_copy, 1).otherwise(0)


def _count_partial_copy_words(size: Column, config: MixConfig) -> Column:
    is_truncated = (config.key() == F.col("cut_key")) & (
        F.col("cut_words") < F.col("cut_size")
    )
    scaled = size.cast("decimal(18,0)") * F.col("cut_words")
    prorated_words = F.call_function("div", scaled, F.col("cut_size"))
    return F.when(is_truncated, prorated_words).otherwise(0)


def allocate_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`."""
    doc_sizes = _compute_document_sizes(docs)
    size = F.col("size")
    allocated_words = _count_full_copies(config) * size + _count_partial_copy_words(
        size, config
    )
    return _join_by_source(doc_sizes, plan_mix(doc_sizes, config)).select(
        "doc_id",
        size,
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy and all columns preserved.

    If a source's budget runs out mid-document, the text of the last copy is truncated there.
    """
    packed_docs = docs.select("doc_id", "source", F.struct("*").alias("row"))
    text = F.col("row.text")
    n_words = F.col("n_words").cast("int")
    copies = (
        _join_by_source(packed_docs, plan_mix(_compute_document_sizes(docs), config))
        .withColumn("last", _count_partial_copy_words(count_words(text), config))
        .select("row", F.explode(_copy_lengths(config)).alias("n_words"))
    )
    truncated_text = F.substring(
        text, 1, F.element_at(find_all(text, WORD_PATTERN), n_words)["end"]
    )
    truncated_row = F.col("row").withField("text", truncated_text)
    row = F.when(n_words.isNull(), F.col("row")).otherwise(truncated_row)
    return with_text(copies.select(F.inline(F.array(row))), F.col("text"))


def _copy_lengths(config: MixConfig) -> Column:
    """Return one null per full copy, then the partial copy's word count (`last`) if nonzero."""
    full_copies = F.array_repeat(
        F.lit(None).cast("bigint"), _count_full_copies(config).cast("int")
    )
    return F.concat(full_copies, F.array_remove(F.array("last"), 0))
