"""Test that sequence packing preserves token IDs, limits padding and balances compute cost."""

import math
import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalmill.llm.arrays import Lists
from signalmill.llm.packing import PackingConfig, pack_documents
from signalmill.llm.queries import packed_pieces, read_documents
from signalmill.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    get_executed_plan,
    random_text,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


@cache
def both_encoders(name=DEFAULT_TOKENIZER_FILE):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=DEFAULT_TOKENIZER_FILE):
    return [*both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids, 0]


def assert_matches_reference_encoding(texts, name=DEFAULT_TOKENIZER_FILE):
    token_ids = both_encoders(name)[0].encode(
        Lists.from_arrow(pa.array(texts, pa.string())), end_id=0
    )
    assert [token_ids[row].tolist() for row in range(len(token_ids))] == [
        reference_token_ids(text, name) for text in texts
    ]


TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "the",
    "'s",
    "'",
    "é",
    "語",
    "12",
    "!",
]
TEXT_FRAGMENTS += ["<|endoftext|>"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert_matches_reference_encoding(texts)


def test_encoding_matches_reference_for_low_code_points_and_alternate_tokenizer():
    assert_matches_reference_encoding(
        [f"x {c}a{c}1{c}!{c} {c}{c}\n{c} y" for c in map(chr, range(0x900))]
    )
    assert_matches_reference_encoding(
        ["Two  Words\n\nhere", *EDGE_CASE_TEXTS], "word_bpe_49k.json"
    )


def pack_sequentially(lengths, config):
    n_sequences = math.ceil(sum(lengths) * (1 + config.spare) / config.capacity)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    pieces = []
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        neg_length, doc_index, start = pending.pop(pending.index(min(pending)))
        candidates = [
            n for n in range(n_sequences) if used[n] - neg_length <= config.capacity
        ]
        least_filled = [n for n in range(n_sequences) if used[n] == min(used)]
        target = min(candidates or least_filled, key=costs.__getitem__)
        length = min(-neg_length, config.capacity - used[target])
        pieces.append((target, used[target], doc_index, start, length))
        used[target], costs[target] = used[target] + length, costs[
            target
        ] + config.cost(length)
        pending += [(neg_length + length, doc_index, start + length)] * (
            length < -neg_length
        )
    return sorted(pieces)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=30), st.sampled_from([0, 0.3]))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths, spare):
    config = PackingConfig(capacity=16, attention_cost=0.5, spare=spare)
    assert config.assign(lengths) == pack_sequentially(lengths, config)


def test_attention_aware_packing_balances_sequence_costs():
    rng = Random(1)
    attention_config = PackingConfig(capacity=1024, attention_cost=0.01, spare=0.3)
    lengths = [min(int(rng.expovariate(1 / 120)) + 1, 500) for _ in range(2000)]

    def compute_cost_stddev(config):
        sequence_ids, *_, piece_lengths = np.array(config.assign(lengths)).T
        return np.bincount(sequence_ids, attention_config.cost(piece_lengths)).std()

    assert (
        compute_cost_stddev(attention_config)
        < compute_cost_stddev(PackingConfig(1024, attention_cost=0, spare=0.3)) / 2
    )


@pytest.mark.parametrize("block_bytes", [2**20, 3000])
def test_documents_round_trip_through_packed_sequences(set_conf, block_bytes):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, n) for n in [*range(0, 90, 3), 5000])]
    rows = [*enumerate(texts), (0, texts[20]), (20, texts[20]), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents_from_rows(rows), "ids", "doc_row", "sequence_id"
    )
    packed_df = pack_documents(
        docs_df, packing=PackingConfig(capacity=64, pad_id=7), block_bytes=block_bytes
    )
    assert "Exchange" not in get_executed_plan(packed_df)

    sequences = packed_df.collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        used = 0
        for piece in sequence.pieces:
            assert piece.offset == used
            used += piece.length
            pieces_by_doc[piece.doc_row, piece.doc_id][piece.start] = token_ids[
                piece.offset : used
            ]
        n_padding = 64 - used if used.bit_count() > 1 else 0
        assert used == sequence.n_tokens and token_ids[used:] == [7] * n_padding
    reconstructed = [
        (key[1], sum(map(pieces.get, sorted(pieces)), []))
        for key, pieces in sorted(pieces_by_doc.items())
    ]
    assert reconstructed == [
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_input_returns_no_sequences():
    assert pack_documents(documents_from_texts([])).isEmpty()


def test_packed_pieces_query_covers_each_token_once_in_fewest_sequences(
    spark, small_data
):
    texts = to_sorted_tuples(read_documents(spark, small_data), "doc_id", "text")
    token_ids = {
        doc_id: np.array(reference_token_ids(text), "<u4") for doc_id, text in texts
    }
    pieces = sorted(packed_pieces(spark, small_data).collect())
    doc_offsets = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        sum(doc_offsets.values()) / 1024
    )
