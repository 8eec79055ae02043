"""Test near-duplicate clustering against a brute-force pairwise comparison of shingle sets."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmill.llm import linking
from signalmill.llm.arrays import Lists, splitmix64
from signalmill.llm.components import connected_components
from signalmill.llm.crowds import split_oversized_buckets
from signalmill.llm.linking import Linker
from signalmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from signalmill.llm.odd_sketches import MinHashConfig
from signalmill.llm.queries import near_duplicate_groups, read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    random_text,
    documents_from_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import create_df, to_sorted_tuples


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def least_reachable(nodes, edges):
    component = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([component[a], component[b]])
        component = {
            node: low if label == high else label for node, label in component.items()
        }
    return component


def brute_force_clusters(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    components = least_reachable(sets, edges)
    return sorted(
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("aAbÉé \n\0", max_size=40), max_size=5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    sets = MinHashConfig().shingle_sets(Lists.from_arrow(pa.array(texts, pa.string())))
    assert sets.lengths.tolist() == [len(shingles(text)) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(sets[a], sets[b])) == len(
            shingles(texts[a]) & shingles(texts[b])
        )


@pytest.mark.parametrize(
    "size, n_own, max_error", [(7, 1, 0.035), (70, 10, 0.035), (99, 1, 0.012)]
)
def test_similar_pairs_have_accurate_sketch_estimates_and_share_an_lsh_band(
    size, n_own, max_error
):
    config, n_pairs = MinHashConfig(), 2000
    hashes = splitmix64(np.arange(n_pairs * (size + n_own), dtype=np.uint64)).reshape(
        n_pairs, -1
    )
    left, right = (
        config.samples(Lists.from_rows(sets))
        for sets in (hashes[:, :size], hashes[:, n_own:])
    )
    sketches = config.odd_sketches(np.vstack([left, right]))
    pair_indices = np.arange(n_pairs)

    errors = config.estimate(*np.split(sketches, 2)) - (size - n_own) / (size + n_own)
    assert abs(errors.mean()) < 0.003 and errors.std() < max_error
    sketch_table = pa.table({"sketch": Lists.from_rows(sketches).to_binary()})
    assert config.sketch_test(sketch_table)(pair_indices, n_pairs + pair_indices).all()
    assert (
        (left == right)
        .reshape(n_pairs, config.n_bands, -1)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_connected_components_of_chain_and_star_graphs():
    chain = Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (500, 500),
    ]
    components_df = connected_components(
        create_df([dict(zip("ab", edge)) for edge in edges], "a long, b long")
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert dict(to_sorted_tuples(components_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_linker_finds_all_components_in_large_sparse_group(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    nodes_df = spark.range(90).selectExpr(
        "id AS node", "if(id < 30, 0, id % 45) AS value"
    )

    def make_equality_predicate(batch):
        values = batch["value"].to_numpy()
        return lambda left, right: values[left] == values[right]

    members_df = nodes_df.selectExpr(
        "0L AS group", "node", "1L AS weight", "~node AS centrality"
    )
    components_df = Linker(
        nodes_df, make_equality_predicate, block_weight=8
    ).components(members_df)
    expected = dict.fromkeys([*range(1, 30), 45], 0) | {
        node: node - 45 for node in range(75, 90)
    }
    assert dict(to_sorted_tuples(components_df)) == expected


@pytest.mark.parametrize("block_docs", [256, 8])
def test_clusters_match_brute_force_regardless_of_block_size(block_docs):
    rng = Random(2)
    base_doc = random_words(rng, 120)
    long_doc = random_words(rng, 30_000)
    numbered_words = [f"w{n}" for n in range(200)]

    def replace_random_words(words, n_edits):
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            f"{rng.random()}" if n in edit_positions else w for n, w in enumerate(words)
        )

    texts = [
        *(replace_random_words(base_doc, rng.randint(0, 5)) for _ in range(60)),
        *(" ".join(base_doc[:100] + random_words(rng, 40)) for _ in range(20)),
        *(" ".join(numbered_words[start : start + 74]) for start in (0, 10, 20, 31)),
        *("a b c d e f g h", "A  B\tC\nD E F G", "É x", "é x", "é X"),
        *(replace_random_words(long_doc, n_edits) for n_edits in (0, 800, 2000)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    clusters_df = find_near_duplicates(
        documents_from_texts(texts).repartition(3), block_docs=block_docs
    )
    assert to_sorted_tuples(clusters_df) == brute_force_clusters(dict(enumerate(texts)))


def test_shared_passage_and_large_cluster_need_no_cross_block_comparisons(monkeypatch):
    monkeypatch.setattr(
        linking, "_across_blocks", lambda members: pytest.fail("there are strays")
    )
    passage, page = (
        [f"{prefix}{n}" for n in range(100)] for prefix in ("shared", "copied")
    )
    overlapping_texts = [
        " ".join(passage + [f"own{doc}.{n}" for n in range(100)]) for doc in range(1500)
    ]
    near_duplicates = [" ".join([*page, f"visit{doc}"]) for doc in range(750)]
    clusters_df = find_near_duplicates(
        documents_from_texts(overlapping_texts + near_duplicates), block_docs=32
    )
    assert to_sorted_tuples(clusters_df.filter("kept"), "doc_id") == list(
        zip(range(1501))
    )


def test_pages_sharing_boilerplate_cluster_only_with_their_own_revisions(monkeypatch):
    monkeypatch.setattr(
        linking, "_across_blocks", lambda members: pytest.fail("there are strays")
    )
    boilerplate = [f"shared{n}" for n in range(160)]
    pages = [boilerplate + [f"own{page}.{n}" for n in range(45)] for page in range(400)]
    revisions = [" ".join([*page, f"revision{n}"]) for page in pages for n in range(3)]
    clusters_df = find_near_duplicates(documents_from_texts(revisions), block_docs=32)
    assert to_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (n, n - n % 3) for n in range(1200)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_splitting_oversized_buckets_preserves_similar_pairs(set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, sets = Random(4), []
    for _ in range(60):
        original = [*range(rng.randint(8, 16)), *rng.sample(range(100, 600), 8)]
        sample_sizes = (
            len(original) - rng.randint(0, 6) for _ in range(rng.randint(1, 5))
        )
        sets += [set(rng.sample(original, n)) for n in sample_sizes]
    # The first five node IDs each map to two shingle sets to simulate duplicate IDs.
    node_shingles = [
        (i % (len(sets) - 5), shingle_set) for i, shingle_set in enumerate(sets)
    ]
    shingles_df = create_df(
        [
            {
                "node": node,
                "n_shingles": len(shingle_set),
                "shingles": sorted(shingle_set),
            }
            for node, shingle_set in node_shingles
        ],
        "node bigint, n_shingles bigint, shingles array<bigint>",
    )
    min_set_size = min(map(len, sets))
    doc_freq = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    bucket_df = shingles_df.selectExpr(
        "node", "0 AS group", f"{len(sets)} AS size", f"{min_set_size} AS smallest"
    )
    groups = defaultdict(set)
    for group, node in to_sorted_tuples(
        split_oversized_buckets(bucket_df, shingles_df, percent=75, max_size=8)
    ):
        groups[group].add(node)

    pairs = [
        ({a, b}, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(node_shingles, 2)
    ]
    similar_pairs = [pair for pair, similarity in pairs if similarity >= 0.75]
    assert any(similarity == 0.75 for _, similarity in pairs)
    assert all(
        any(pair <= group for group in groups.values()) for pair in similar_pairs
    )

    def has_mostly_common_shingles(shingle_set):
        n_common = sum(doc_freq[shingle] > 8 for shingle in shingle_set)
        return n_common >= 0.75 * (len(shingle_set) + max(min_set_size - n_common, 0))

    assert groups.pop(0) == {
        node
        for node, shingle_set in node_shingles
        if node < 5 or has_mostly_common_shingles(shingle_set)
    }
    assert max(map(len, groups.values())) <= 8


def test_copies_similar_only_to_original_link_to_it_in_every_block(monkeypatch):
    layouts, original_layout = [], Linker._layout

    def record_layout(linker, anchored):
        layouts.append(original_layout(linker, anchored))
        return layouts[-1]

    monkeypatch.setattr(Linker, "_layout", record_layout)
    page = [f"copied{n}" for n in range(100)]
    copies = [page + [f"own{doc}.{n}" for n in range(25)] for doc in range(200)]
    clusters_df = find_near_duplicates(
        documents_from_texts(map(" ".join, [*copies, page])), block_docs=32
    )
    assert (
        to_sorted_tuples(clusters_df.filter("kept"), "doc_id") == [(0,)]
        and layouts[-1].isEmpty()
    )


def test_deduplication_keeps_one_full_row_per_cluster():
    text = random_text(Random(3), 100)
    rows = [
        (2, text),
        (2, text),
        (7, f"{text} more"),
        (None, "no id"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        documents_from_rows(rows), "node", "kept", "row", "signature", "_place"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "node") == [
        (2, "clutter"),
        (3, "clutter"),
        (4, "clutter"),
    ]


def test_empty_input_returns_no_clusters():
    assert find_near_duplicates(documents_from_texts([])).isEmpty()


def test_near_duplicate_groups_query_matches_brute_force(spark, small_data):
    texts = dict(to_sorted_tuples(read_documents(spark, small_data), "doc_id", "text"))
    assert to_sorted_tuples(
        near_duplicate_groups(spark, small_data)
    ) == brute_force_clusters(texts)
