"""NumPy views of Arrow string and list columns, for vectorized processing without per-word loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Process texts in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024
_OVERHEAD_BYTES_PER_TEXT = 256
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Lists:
    """Ragged numeric array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Lists":
        """View the bytes of a string or binary column as `dtype`. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list_array(cls, column: pa.Array | pa.ChunkedArray) -> "Lists":
        """Convert a Spark `array<bigint>` column to lists of unsigned 64-bit integers."""
        lengths = pc.list_value_length(column).to_numpy()
        return cls(
            pc.list_flatten(column).to_numpy().view(np.uint64),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def from_rows(cls, matrix: np.ndarray) -> "Lists":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Lists":
        lengths = self.lengths[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Sum each list of 64-bit integers, wrapping around on overflow."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])

    def chunks(self, size: int = _CHUNK_BYTES) -> Iterator["Lists"]:
        """Yield one or more consecutive chunks of about `size` values, never splitting a list."""
        padded_offsets = self.offsets[:-1] + _OVERHEAD_BYTES_PER_TEXT * np.arange(
            len(self)
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(padded_offsets // size)) + 1, len(self)]
        ):
            offsets = self.offsets[start : end + 1]
            yield Lists(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list_array(self) -> pa.Array:
        """Convert lists of 64-bit integers to an Arrow array matching Spark's `array<bigint>`."""
        offsets = pa.array(self.offsets, pa.int32())
        return pa.ListArray.from_arrays(offsets, self.values.view(np.int64))


def translate(values: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


def hash_tokens(texts: Lists, byte_classes: bytes) -> Lists:
    """Return 64-bit token hashes per text. A token is a maximal run of one nonzero byte class."""
    classes = translate(texts.values, byte_classes)
    is_boundary = np.empty(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    return Lists(
        _hash_slices(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice in 8-byte blocks. Most words fit in a single block."""
    padded = np.append(data, np.zeros(8, np.uint8))
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        n_remaining = end - start
        block = block_view[start] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return splitmix64(splitmix64(block) + n_remaining.view(np.uint64))

    hashes = hash_block(starts, ends)
    long_indices = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_indices] - starts[long_indices] - 1) // 8
    extra_starts = np.repeat(starts[long_indices], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    extra_hashes = hash_block(
        extra_starts, np.repeat(ends[long_indices], n_extra_blocks)
    )
    hashes[long_indices] += Lists(
        extra_hashes, lengths_to_offsets(n_extra_blocks)
    ).sums()
    return hashes
