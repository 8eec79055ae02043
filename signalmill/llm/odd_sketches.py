"""Shingle sets, MinHash signatures, LSH band keys and odd sketches for near-duplicate detection.

An odd sketch flips one bit of a bitmap for each MinHash value. Values shared by two documents
cancel in the XOR of their sketches, so its population count estimates how many differ. Fewer
differences mean fewer collisions, so the estimate is most precise for highly similar documents
(Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities Using Odd Sketches", 2014).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from signalmill.llm.arrays import (
    WHITE_SPACE,
    Lists,
    hash_tokens,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    translate,
)
from signalmill.llm.linking import PairPredicate

SIGNATURE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, sketch binary"
)

_LOWER_CASE = bytes(range(256)).lower()
_WORD_BYTES = bytes(byte not in WHITE_SPACE for byte in range(256))
# A pair is ruled out if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent`. With
    the defaults, the false negative rate is about 1 in 400,000 at the threshold, and less than
    1 in 100 million at 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 48
    samples_per_band: int = 5
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.samples_per_band

    def shingle_sets(self, texts: Lists) -> Lists:
        """Return the sorted, distinct 64-bit hashes of each text's word shingles, lowercasing A-Z.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        words = hash_tokens(
            Lists(translate(texts.values, _LOWER_CASE), texts.offsets), _WORD_BYTES
        )
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(
            words.values, np.repeat(words.offsets[1:], self.shingle_words), 0
        )
        hashes = padded
        for position in range(1, self.shingle_words):
            hashes = splitmix64(hashes[:-1]) + padded[position:]
        starts = words.offsets[:-1] + self.shingle_words * np.arange(len(texts))
        shingles = Lists(
            splitmix64(hashes[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts),
        )

        for index in np.flatnonzero(counts > 1):
            shingles[index].sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return Lists(
            shingles.values[distinct_idx],
            np.searchsorted(distinct_idx, shingles.offsets),
        )

    def samples(self, sets: Lists) -> np.ndarray:
        """Return a row of MinHash values per set, each hashed with its permutation index."""
        perm_ids = np.arange(self.n_samples, dtype=np.uint64)
        elements = (sets.values >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.lengths)
        permuted = np.empty_like(elements)
        minima = np.zeros((self.n_samples, len(sets)), np.uint32)
        starts = sets.offsets[non_empty]
        for row, multiplier in zip(minima, splitmix64(perm_ids).astype(np.uint32) | 1):
            np.multiply(elements, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return splitmix64(minima.T | perm_ids << 32)

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build a uint64 bitmap per row. A bit is set if an odd number of samples map to it."""
        bits = samples % self.sketch_bits
        sketches = np.zeros((len(samples), self.sketch_bits // 64), np.uint64)
        word_indices = np.arange(len(samples))[:, None], (bits // 64).view(np.int64)
        np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << bits % 64)
        return sketches

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of odd sketches."""
        odd_fraction = np.bitwise_count(left ^ right).sum(axis=-1) / self.sketch_bits
        parity_bias = np.maximum(1 - 2 * odd_fraction, 1 / self.sketch_bits)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def signatures(self, texts: Lists) -> pa.StructArray:
        """Return a `SIGNATURE_SCHEMA` row per text. Equal sets share a 128-bit fingerprint."""
        sets = self.shingle_sets(texts)
        fingerprint_halves = (
            sets.sums(),
            Lists(splitmix64(sets.values), sets.offsets).sums(),
        )
        samples = self.samples(sets)
        bands = samples.reshape(len(sets), self.n_bands, self.samples_per_band).sum(
            axis=2
        )
        fields = {
            "n_shingles": sets.lengths,
            "fingerprint": Lists.from_rows(
                np.stack(fingerprint_halves, axis=1)
            ).to_binary(),
            "bands": Lists.from_rows(bands).to_list_array(),
            "sketch": Lists.from_rows(self.odd_sketches(samples)).to_binary(),
        }
        return pa.record_batch(fields).to_struct_array()

    def sketch_test(self, table: pa.Table) -> PairPredicate:
        """Build a predicate that prefilters row pairs by the similarity estimated from `sketch`."""
        sketches = Lists.from_arrow(table["sketch"], "<u8").values.reshape(
            len(table), -1
        )
        threshold = self.percent / 100
        margin = _STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.n_samples
        )
        return (
            lambda a, b: self.estimate(sketches[a], sketches[b]) >= threshold - margin
        )

    def exact_test(self, table: pa.Table) -> PairPredicate:
        """Build a predicate that prefilters by sketch, then checks exact Jaccard on `shingles`."""
        sketch_filter = self.sketch_test(table)
        sets = Lists.from_list_array(table["shingles"])

        def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
            n_shared = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketch_filter(left, right)
            for pair in np.flatnonzero(is_match):
                is_match[pair] = is_similar(sets[left[pair]], sets[right[pair]])
            return is_match

        return verify_pairs
