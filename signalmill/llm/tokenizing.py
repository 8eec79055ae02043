"""Batch tokenization that produces exactly the token ids defined by a `tokenizers` file.

A byte-level BPE never merges across the whitespace before a word, so a batch is split at those
boundaries and each distinct word is encoded once. Ordinary words take a fast path through
`tiktoken`, which applies the same vocabulary several times faster. Other words, and other
tokenizer types, fall back to `tokenizers`.
"""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from signalmill import filesystem
from signalmill.llm.arrays import Lists, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Texts are encoded in blocks of this size, where deduplication leaves about one word in five.
BLOCK_BYTES = 8 * 1024 * 1024

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_ORDINARY_WORD_LENGTH = 256
_BYTES_PER_ROW = 64


def get_default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE file in the local directory `$TOKENIZER_DIR`."""
    return (
        f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that tasks can build an `Encoder`."""
    return spark.sparkContext.broadcast(
        filesystem.read_text(spark, path or get_default_tokenizer_path())
    )


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about `target_bytes` of `text` each, preserving order."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            Lists.from_arrow(batch["text"]).lengths + _BYTES_PER_ROW
        )
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.Table.from_batches([*pending, batch[start:end]])
            pending = []
            remaining_bytes = target_bytes
            start = end
        pending.append(batch[start:])
        remaining_bytes -= offsets[-1] - offsets[start]
    if remaining_bytes < target_bytes:
        yield pa.Table.from_batches(pending)


class Encoder:
    """Encodes texts without adding special tokens.

    A special token that appears literally in a text is mapped to its id, unless
    `split_special_tokens` is set, in which case it is encoded as plain text.
    """

    def __init__(self, tokenizer_json: str, split_special_tokens: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = split_special_tokens
        config = json.loads(tokenizer_json)
        self._words = _WordEncoder(config) if _is_plain_byte_level(config) else None

    def encode(self, texts: Lists, end_id: int) -> Lists:
        """Encode each UTF-8 text as 32-bit token ids and append `end_id`."""
        ids = self._by_word(texts) if self._words else self._one_by_one(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return Lists(terminated_ids, lengths_to_offsets(ids.lengths + 1))

    def _one_by_one(self, texts: Lists) -> Lists:
        strings = texts.to_binary().cast(pa.string()).to_pylist()
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        )
        id_lists = pa.array(ids, pa.large_list(pa.uint32()))
        return Lists(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())

    def _by_word(self, texts: Lists) -> Lists:
        is_boundary = np.append(self._words.starts_word(texts.values), True)
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = Lists(texts.values, boundaries).to_binary().dictionary_encode()
        unique_words = Lists.from_arrow(dict_encoded.dictionary)

        use_fast_path = self._words.is_ordinary(unique_words)
        fast_idx = np.flatnonzero(use_fast_path)
        fallback_idx = np.flatnonzero(~use_fast_path)
        parts = self._words.encode(unique_words.take(fast_idx)), self._one_by_one(
            unique_words.take(fallback_idx)
        )
        inverse_idx = np.argsort(np.append(fast_idx, fallback_idx), kind="stable")
        ids_by_word = pa.concat_arrays([part.to_binary() for part in parts]).take(
            inverse_idx
        )
        ids = Lists.from_arrow(ids_by_word.take(dict_encoded.indices), "<u4")
        return Lists(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer only splits by `_BYTE_LEVEL_SPLIT` and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["rstrip"] or set(token["content"]) & set(" \n")
            for token in _get_added_tokens(config)
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids)) and len(
        _get_bpe_vocab(config)
    ) == 256 + len(merge_ids)


def _get_added_tokens(config: dict) -> list[dict]:
    return config.get("added_tokens", [])


def _get_bpe_vocab(config: dict) -> dict[str, int]:
    special_tokens = {token["content"] for token in _get_added_tokens(config)}
    return {
        token: id_
        for token, id_ in config["model"]["vocab"].items()
        if token not in special_tokens
    }


class _WordEncoder:
    """Encodes words that include their leading whitespace and so can be concatenated in any order."""

    def __init__(self, config: dict):
        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, start=0x100))
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): id_
            for token, id_ in _get_bpe_vocab(config).items()
        }
        self._bpe = tiktoken.Encoding(
            "words", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

        byte_values = np.arange(256)
        may_be_special = np.isin(
            byte_values,
            [token["content"].encode()[0] for token in _get_added_tokens(config)],
        )
        # Every UTF-8 whitespace character starts with one of these bytes.
        may_be_whitespace = (byte_values <= 0x20) | np.isin(
            byte_values, [0xC2, 0xE1, 0xE2, 0xE3]
        )
        self._begins_word = ~(may_be_whitespace | may_be_special)
        # The two libraries may use different Unicode versions and disagree beyond two-byte characters.
        self._is_unusual = (byte_values >= 0xE0) | may_be_special

    def starts_word(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are a space or line feed immediately before a word."""
        is_start = (data == ord(" ")) | (data == ord("\n"))
        whitespace_idx = np.flatnonzero(is_start)
        is_start[whitespace_idx] = self._begins_word[
            data.take(whitespace_idx + 1, mode="clip")
        ]
        return is_start

    def is_ordinary(self, words: Lists) -> np.ndarray:
        starts = words.offsets[:-1]
        has_supported_length = (words.lengths > 1) & (
            words.lengths <= _MAX_ORDINARY_WORD_LENGTH
        )
        has_unsupported_byte = np.logical_or.reduceat(
            self._is_unusual[words.values], starts
        )
        return (
            self.starts_word(words.values)[starts]
            & has_supported_length
            & ~has_unsupported_byte
        )

    def encode(self, words: Lists) -> Lists:
        ids = self._bpe.encode_to_numpy(words.values.tobytes().decode())
        return Lists(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )
