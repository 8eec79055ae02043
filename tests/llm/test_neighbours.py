"""Test that prefix forest search has high recall against brute force and exact cosine scores."""

import math

import numpy as np
import pytest

from signalmill.llm.neighbours import measure_recall, find_nearest_neighbours
from signalmill.llm.prefix_forest import PrefixForest, SearchConfig
from signalmill.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, to_sorted_tuples


def table(rows):
    schema = "vec_id bigint, embedding array<double>"
    return create_df(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows], schema
    )


def cosine_similarities(vectors, query_id):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        np.arange(len(vectors)) == query_id,
        -np.inf,
        unit_vectors @ unit_vectors[query_id],
    )


def recall(vectors, neighbour_ids):
    """Return the mean recall@5 across queries."""
    ground_truth = {
        query_id: np.argsort(-cosine_similarities(vectors, query_id))[:5]
        for query_id in neighbour_ids
    }
    return np.mean(
        [
            np.isin(ground_truth[query_id], ids).mean()
            for query_id, ids in neighbour_ids.items()
        ]
    )


def assert_neighbour_recall(vectors, neighbours_df, query_ids):
    neighbour_ids = {query_id: [] for query_id in query_ids}
    for query_id, rank, vec_id, score in to_sorted_tuples(neighbours_df):
        neighbour_ids[query_id].append(vec_id)
        assert rank == len(neighbour_ids[query_id])
        assert score == pytest.approx(
            cosine_similarities(vectors, query_id)[vec_id], abs=1e-12
        )
    assert (
        set(map(len, neighbour_ids.values())) == {5}
        and recall(vectors, neighbour_ids) >= 0.9
    )


@pytest.mark.parametrize(
    "n_clusters, noise, max_share", [(1, 100, 0.6), (200, 0.3, 0.05)]
)
def test_candidate_count_adapts_to_data_distribution(n_clusters, noise, max_share):
    rng = np.random.default_rng(1)
    ids = np.arange(20_000)
    centres = rng.normal(size=(n_clusters, 48))
    vectors = centres[ids % n_clusters] + noise * rng.normal(size=(len(ids), 48))
    forest = PrefixForest(ids, vectors, SearchConfig())
    query_ids = ids[:60]
    nearest = forest.nearest(
        query_ids, vectors[query_ids], np.full(len(query_ids), -np.inf)
    )

    assert (
        recall(
            vectors,
            {
                query_id: neighbour_ids
                for query_id, (neighbour_ids, _) in zip(query_ids, nearest)
            },
        )
        >= 0.93
    )
    assert forest.n_scored < max_share * len(ids) * len(query_ids)


def test_recall_holds_across_multiple_shards_and_query_blocks():
    vectors = np.random.default_rng(2).normal(size=(1000, 16))
    vectors_df = table(enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 110"), block_numbers=8000
    )
    assert_neighbour_recall(vectors, neighbours_df, range(110))


def test_recall_is_measured_against_every_vector():
    vectors_df = table((n, [math.cos(n / 10), math.sin(n / 10)]) for n in range(20))
    neighbour_rows = [{"query_id": 0, "vec_id": vec_id} for vec_id in (0, 1, 2, 4, 9)]
    neighbours_df = create_df(neighbour_rows, "query_id int, vec_id int")
    assert (
        measure_recall(neighbours_df, vectors_df, vectors_df.filter("vec_id = 0"), k=4)
        == 0.75
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id():
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        *[(0, [1, 0])] * 2,
        *[
            (9, [3e200, 4e200]),
            (4, [0.75, 1]),
            (2, [3, 4]),
            (2, [3, 4]),
            (7, [-2e-200, 0]),
        ],
        *[(8, [1, 0, 0]), (None, [1, 0]), *enumerate(invalid_vectors, start=10)],
    ]
    vectors_df = with_conflicting_columns(table(rows), "shard", "score", "floor")
    actual = to_sorted_tuples(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id IN (0, 8) OR vec_id >= 10")
        )
    )
    assert {row[0] for row in actual} == {0}
    assert [row[3] for row in actual] == pytest.approx([0.6, 0.6, 0.6, -1])
    assert [row[2] for row in actual if row[2] != 9] == [2, 4, 7]


def test_returns_smallest_ids_among_duplicate_vectors():
    vectors_df = table(
        (n, [0.1, 0.7, 0.3] if n % 2 else [1, -n, 2]) for n in range(400)
    )
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 5"))
    assert to_sorted_tuples(neighbours_df, "rank", "vec_id") == list(
        enumerate([1, 3, 7, 9, 11], start=1)
    )


def test_empty_input_returns_no_neighbours():
    assert find_nearest_neighbours(table([]), table([(1, [1.0])])).isEmpty()


def test_nearest_embeddings_queries_every_fiftieth_embedding(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert_neighbour_recall(
        vectors, nearest_embeddings(spark, small_data), range(0, len(vectors), 50)
    )
