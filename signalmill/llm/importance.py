"""Select documents that resemble a target corpus using importance resampling.

The target and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A
document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples without replacement in proportion to the weights (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

Text is scanned but never shuffled. Null or empty text has no n-grams and is never selected. Rows
with the same `doc_id` and text get the same noise, so they are kept or dropped together. A null id
is treated like any other id. Empty input yields an empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.arrays import WHITE_SPACE, Lists, hash_tokens, splitmix64
from signalmill.llm.prefix_scan import prefix_scan
from signalmill.operators.ordered import running_sum
from signalmill.workspace import materialize

N_BUCKETS = 2**18
# The target model is fitted on at most this many documents, whose ids are broadcast.
MAX_TARGET_DOCS = 200_000
# Additive smoothing that shrinks the ratio of a rare bucket towards 1.
PSEUDO_COUNT = 10
# Log weights of longer texts are normalized to this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256
# A passage with a log ratio below -0.25 per n-gram is implausible under the target model.
MIN_PLAUSIBLE_LOG_WEIGHT = -0.25 * PASSAGE_NGRAMS

# A token is a run of alphanumeric characters or a run of punctuation.
_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
# Log ratios are summed in fixed point with this unit, so results do not depend on batching.
_LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class NgramModels:
    """Per-bucket counts of hashed n-grams in the target and the raw corpus."""

    target: np.ndarray
    raw: np.ndarray

    def log_ratios(self) -> np.ndarray:
        """Return each bucket's log target-to-raw probability ratio (0 if the target is empty)."""
        expected = self.raw * (self.target.sum() / max(self.raw.sum(), 1))
        return np.log((self.target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def hash_ngrams(texts: Lists, n_buckets: int) -> Lists:
    """Return two hash buckets per token: one for its unigram and one for the bigram ending at it.

    All bigrams of two identical tokens share a bucket, so repetition is detected for any word.
    """
    tokens = hash_tokens(texts, _BYTE_CLASSES)
    previous = np.roll(tokens.values, 1)
    previous[tokens.offsets[:-1][tokens.lengths > 0]] = 0
    bigrams = np.where(
        previous == tokens.values, 0, splitmix64(previous) + tokens.values
    )
    hashes = np.stack([tokens.values, bigrams], axis=1).ravel()
    return Lists(
        ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64), 2 * tokens.offsets
    )


def fit_models(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = N_BUCKETS,
    max_target_docs: int = MAX_TARGET_DOCS,
) -> NgramModels:
    """Count the n-grams of all `docs` and of the `target_ids` subset in a single scan.

    If there are more than `max_target_docs` target ids, a deterministic sample of them is used.
    """
    target_sample = (
        target_ids.select("doc_id", F.lit(True).alias("is_target"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_target_docs)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            is_target = batch["is_target"]
            for bucket_counts, mask in zip(
                counts, (is_target.is_valid(), is_target.is_null())
            ):
                for texts in Lists.from_arrow(batch["text"].filter(mask)).chunks():
                    np.add.at(bucket_counts, hash_ngrams(texts, n_buckets).values, 1)
        used_buckets = np.flatnonzero(counts.any(axis=0))
        target, non_target = counts[:, used_buckets]
        yield pa.record_batch(
            {"bucket": used_buckets, "target": target, "raw": target + non_target}
        )

    totals = (
        docs.select("doc_id", "text")
        .join(F.broadcast(target_sample), "doc_id", "left")
        .select("text", "is_target")
        .mapInArrow(count_ngrams, "bucket bigint, target bigint, raw bigint")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toArrow()
    )
    models = NgramModels(*np.zeros((2, n_buckets), np.int64))
    models.target[totals["bucket"].to_numpy()] = totals["target"].to_numpy()
    models.raw[totals["bucket"].to_numpy()] = totals["raw"].to_numpy()
    return models


def _log_weight(docs: DataFrame, models: NgramModels) -> Column:
    quantized_log_ratios = np.rint(models.log_ratios() / _LOG_UNIT).astype(np.int64)
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(quantized_log_ratios)

    @F.arrow_udf("double")
    def log_weight(column: pa.Array) -> pa.Array:
        weights = []
        for texts in Lists.from_arrow(column).chunks():
            ngrams = hash_ngrams(texts, len(log_ratios_bc.value))
            total = (
                Lists(log_ratios_bc.value[ngrams.values], ngrams.offsets).sums()
                * _LOG_UNIT
            )
            n_passages = np.maximum(ngrams.lengths / PASSAGE_NGRAMS, 1)
            weights.append(pa.array(total / n_passages, mask=ngrams.lengths == 0))
        return pa.concat_arrays(weights)

    return log_weight("text")


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from `seed` and `doc_id`, so task retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def compute_importance_weights(docs: DataFrame, models: NgramModels) -> DataFrame:
    """Materialize each row's `doc_id` and `log_weight`, which is null for text with no n-grams."""
    return materialize(
        docs.select("doc_id", _log_weight(docs, models).alias("log_weight"))
    )


def _is_in_top_k(
    weights: DataFrame, log_weight: Column, k: int | None, seed: int
) -> Column:
    valid_weights = weights.filter(F.col("log_weight").isNotNull())
    if k is None:
        k = valid_weights.filter(
            F.col("log_weight") >= MIN_PLAUSIBLE_LOG_WEIGHT
        ).count()
    sort_keys = valid_weights.select(
        (-(F.col("log_weight") + _gumbel_noise(seed))).alias("descending")
    )
    ranked = prefix_scan(sort_keys, [], ["descending"], rank=running_sum(F.lit(1)))
    (threshold,) = ranked.filter(F.col("rank") <= k).agg(-F.max("descending")).first()
    return F.coalesce(
        log_weight + _gumbel_noise(seed) >= F.lit(threshold), F.lit(False)
    )


def gumbel_top_k(weights: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Return `doc_id`, `log_weight` and a `kept` flag marking a weighted sample of `k` rows.

    `k` defaults to the number of documents that are plausible under the target model, so the sample
    is as large as the corpus can supply. Rows tied with the k-th row are also kept.
    """
    is_kept = _is_in_top_k(weights, F.col("log_weight"), k, seed)
    return weights.select("doc_id", "log_weight", is_kept.alias("kept"))


def resample(
    docs: DataFrame, models: NgramModels, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows of `docs` selected by `gumbel_top_k`, preserving all columns.

    Weights are recomputed and compared with the top-k threshold to avoid joining the texts.
    """
    return docs.filter(
        _is_in_top_k(
            compute_importance_weights(docs, models), _log_weight(docs, models), k, seed
        )
    )
