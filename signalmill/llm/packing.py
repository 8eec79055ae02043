"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence's cost is linear in its token count plus
quadratic in each piece's length. Documents are assigned greedily, longest first, to the lowest-cost
sequence with enough free space. A document that fits in no sequence is split: it fills the sequence
with the most free space, and the remainder is requeued.

Documents are packed within each partition, in blocks of a few thousand, without a shuffle. A block
wastes less than one sequence. Sequence ids are unique but not consecutive, and depend on the input
partitioning.

A null or empty text is encoded as just the end id. Every row is packed, including duplicates and
rows with a null id; `doc_row` distinguishes them. Ties go to the earlier row and the earlier
sequence. Empty input produces no sequences. Other columns are ignored.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalmill.llm.arrays import Lists, lengths_to_offsets
from signalmill.llm.tokenizing import (
    BLOCK_BYTES,
    Encoder,
    rebatch_by_size,
    broadcast_tokenizer,
)

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "doc_row", "doc_tokens", "start", "length", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "n_tokens": pa.int64(),
        "cost": pa.float64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A document slice of `length` tokens from `start`, placed at `offset` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    A piece of n tokens costs n + `attention_cost` * n * n; the default suits a causal transformer
    with hidden size 768. `spare` is the fraction of extra sequences to allocate, trading more
    padding for fewer splits. A sequence whose length is a power of two is only padded if
    `pad_powers_of_two` is set.
    """

    capacity: int = 1024
    attention_cost: float = 1 / (12 * 768)
    spare: float = 0.0
    end_id: int = 0
    pad_id: int = 0
    pad_powers_of_two: bool = False

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.spare < 0:
            raise ValueError(
                "capacity must be positive, and spare must not be negative"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + self.attention_cost * length * length

    def assign(self, lengths: Sequence[int]) -> list[Piece]:
        """Assign documents to sequences and return the pieces sorted by sequence and offset."""
        n_sequences = math.ceil(sum(lengths) * (1 + self.spare) / self.capacity)
        pending = sorted(
            (-length, document, 0) for document, length in enumerate(lengths)
        )
        # Sequences that can fit the next piece are ordered by cost, the others by free space.
        # Pieces never get longer, so a sequence stays in the cost heap until it is selected.
        cost_heap = [(0.0, sequence, 0) for sequence in range(n_sequences)]
        space_heap = []
        pieces = []
        while pending:
            neg_length, document, start = heapq.heappop(pending)
            while space_heap and space_heap[0][0] - neg_length <= self.capacity:
                used, cost, sequence = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, sequence, used))
            if cost_heap:
                cost, sequence, used = heapq.heappop(cost_heap)
            else:
                used, cost, sequence = heapq.heappop(space_heap)
            length = min(-neg_length, self.capacity - used)
            pieces.append(Piece(sequence, used, document, start, length))
            heapq.heappush(
                space_heap, (used + length, cost + self.cost(length), sequence)
            )
            if length < -neg_length:
                heapq.heappush(pending, (neg_length + length, document, start + length))
        return sorted(pieces)

    def fill(self, docs: pa.Table, tokens: Lists) -> pa.RecordBatch:
        """Build the packed sequences for a block of documents from their token ids."""
        assignments = self.assign(tokens.lengths.tolist())
        sequence, offset, document, start, length = np.array(assignments).T.copy()
        seq_starts = np.flatnonzero(offset == 0)
        n_tokens = np.add.reduceat(length, seq_starts)
        is_padded = self.pad_powers_of_two | (n_tokens & (n_tokens - 1) != 0)
        bounds = lengths_to_offsets(np.where(is_padded, self.capacity, n_tokens))

        ids = np.full(bounds[-1], self.pad_id, f"<u{ID_BYTES}")
        src_offsets = tokens.offsets[document] + start
        for dst, src, n in zip(bounds[sequence] + offset, src_offsets, length):
            ids[dst : dst + n] = tokens.values[src : src + n]
        doc_keys = [
            docs[name].take(document).combine_chunks() for name in ("doc_id", "doc_row")
        ]
        fields = [*doc_keys, tokens.lengths[document], start, length, offset]
        pieces = pa.ListArray.from_arrays(
            np.append(seq_starts, len(assignments)),
            pa.StructArray.from_arrays(fields, _PIECE_FIELDS),
        )
        costs = np.add.reduceat(self.cost(length), seq_starts)
        packed_ids = Lists(ids, bounds).to_binary()
        return pa.record_batch([packed_ids, n_tokens, costs, pieces], _SEQUENCE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are `sequence_id`, `ids` (little-endian uint32), `n_tokens` (before padding), `cost`
    and `pieces`. Each piece has its document's `doc_id`, `doc_row` and `doc_tokens`, its `start` in
    the document, its `length`, and its `offset` in the sequence.
    `tokenizer_path` points to a `tokenizers` file.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in rebatch_by_size(batches, block_bytes):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            tokens = encoder.encode(Lists.from_arrow(block["text"]), packing.end_id)
            yield packing.fill(block, tokens)

    unique_id = F.monotonically_increasing_id
    text = F.make_valid_utf8("text").alias("text")
    return (
        docs.select(F.col("doc_id").cast("bigint"), unique_id().alias("doc_row"), text)
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
        .select(unique_id().alias("sequence_id"), "*")
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of `ids` and a CRC-32 checksum."""

    def with_ids(piece: Column) -> Column:
        ids = F.substring(
            "ids", ID_BYTES * piece["offset"] + 1, ID_BYTES * piece["length"]
        )
        return piece.withField("ids", ids)

    pieces = sequences.select(
        "sequence_id", "cost", F.inline(F.transform("pieces", with_ids))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    cost = F.col("cost").alias("sequence_cost")
    columns = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select(*columns, "doc_row", cost, "ids")
