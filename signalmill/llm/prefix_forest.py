"""Approximate nearest neighbour index over one shard (Bawa et al., "LSH Forest", 2005).

Each tree hashes a vector to 64 bits, one per random hyperplane, and is stored as a sorted array of
those hashes, so vectors that share a prefix form a contiguous range. A search starts at the longest
prefix that any tree has in common with the query. It then shortens the prefix in all trees, one bit
at a time, and scores each new candidate by exact cosine similarity.

Two vectors at an angle t collide in a bit with probability 1 - t / pi. This gives the depth at
which a neighbour as near as the k-th best has most likely been seen, so the search stops
adaptively: early on clustered data and late on scattered data (Aumueller et al., "PUFFINN", 2019).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from signalmill.llm.arrays import concat_ranges

HASH_BITS = 64

# Neighbour ids and cosine similarities for one query, most similar first.
Nearest = tuple[np.ndarray, np.ndarray]

# Masks for the bits after a prefix, indexed by prefix length from 0 to HASH_BITS.
_SUFFIX_MASKS = np.array(
    [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for finding each of the `k` nearest neighbours with probability at least `recall`.

    Regardless of `recall`, a search scores at least `min_share` of a shard and at least `k` vectors.
    """

    k: int = 5
    recall: float = 0.95
    min_share: float = 0.02
    n_trees: int = 64
    seed: int = 0

    def is_complete(self, depth: int, cosine: float) -> bool:
        """Check whether prefix length `depth` meets the recall target at this cosine similarity."""
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - collision_prob**depth) ** self.n_trees >= self.recall


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms after exact power-of-two scaling to avoid overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


class PrefixForest:
    """An LSH Forest index over non-zero vectors of the same dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self.ids, self.search = ids, config
        self.vectors, self.norms = rescale_vectors(vectors)
        shape = config.n_trees, vectors.shape[1], HASH_BITS
        self._planes = np.random.default_rng(config.seed).standard_normal(shape)
        hashes = self._hash(self.vectors)
        self._members = np.argsort(hashes, axis=1).astype(np.int32)
        self._trees = np.take_along_axis(hashes, self._members, axis=1)
        self.n_scored = 0

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[Nearest]:
        """Yield the nearest neighbours of each query, excluding vectors with the query's id.

        `min_scores` holds, per query, a lower bound on the k-th best cosine similarity across all
        shards, or negative infinity. Vectors below it are neither searched for nor returned.
        """
        queries, norms = rescale_vectors(queries)
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_args = ids[batch], queries[batch], norms[batch], min_scores[batch]
            yield from map(
                self._ascend, *query_args, *self._prefix_ranges(queries[batch])
            )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        sign_bits = (
            np.packbits(vectors @ planes > 0, axis=1) for planes in self._planes
        )
        return np.array([bits.view(">u8")[:, 0] for bits in sign_bits], np.uint64)

    def _prefix_ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix start and end offsets into flattened `_members`, by query, depth and tree."""
        starts, ends = [], []
        for tree_idx, (tree, hashes) in enumerate(
            zip(self._trees, self._hash(queries)[..., None])
        ):
            starts.append(
                tree_idx * len(tree) + tree.searchsorted(hashes & ~_SUFFIX_MASKS)
            )
            ends.append(
                tree_idx * len(tree)
                + tree.searchsorted(hashes | _SUFFIX_MASKS, side="right")
            )
        return np.stack(starts, axis=-1), np.stack(ends, axis=-1)

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        norm: float,
        min_score: float,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Nearest:
        k, sizes = self.search.k, ends - starts
        n_matches = np.append(sizes.sum(axis=1), 0)
        n_to_score = max(k, self.search.min_share * len(self.ids))
        is_seen = self.ids == query_id
        ids = self.ids[:0]
        scores = np.empty(0)
        for depth in reversed(np.flatnonzero(n_matches).tolist()):
            if n_matches[depth] > n_matches[depth + 1]:
                was_seen = is_seen.copy()
                is_seen[
                    self._members.take(concat_ranges(starts[depth], sizes[depth]))
                ] = True
                new_idx = np.flatnonzero(is_seen != was_seen)
                cosines = np.einsum("ij,j->i", self.vectors[new_idx], query) / (
                    self.norms[new_idx] * norm
                )
                n_to_score, self.n_scored = n_to_score - len(
                    new_idx
                ), self.n_scored + len(new_idx)

                meets_threshold = cosines >= min_score
                ids = np.append(ids, self.ids[new_idx[meets_threshold]])
                scores = np.append(scores, cosines[meets_threshold])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == k else min_score
            if n_to_score <= 0 and self.search.is_complete(depth, min_score):
                break
        return ids, scores
