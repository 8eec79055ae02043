"""Test that scanning token files recovers document boundaries regardless of block size."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmill.llm import token_files
from signalmill.llm.token_files import scan_token_files, compute_token_totals
from tests.support import to_sorted_tuples


def with_file_basename(df):
    return df.withColumn("file", F.url_decode(F.substring_index("file", "/", -1)))


@pytest.mark.parametrize("id_bytes, block_ids", [(2, 1), (2, 7), (4, 10_000)])
def test_reassembles_documents_across_block_boundaries(
    spark, tmp_path, monkeypatch, id_bytes, block_ids
):
    monkeypatch.setattr(token_files, "_BLOCKS_PER_SLICE", 3)
    rng, separator, expected = Random(1), 0x0101, []
    files = {
        "many.bin": ([0, 0, 5, 60, *(rng.randint(0, 9) for _ in range(20))], 0),
        "cut off.bin": ([6, 6], 20),
        "endless.bin": ([], 14),
        "empty.bin": ([], 0),
    }
    for filename, (lengths, n_trailing) in files.items():
        token_ids = []
        for doc_no, length in enumerate(
            [*lengths, n_trailing] if n_trailing else lengths
        ):
            terminated = doc_no < len(lengths)
            expected.append((filename, doc_no, len(token_ids), length, terminated))
            # When adjacent, these 2-byte token IDs contain the separator bytes at an unaligned offset.
            token_ids += ([0x0100, 0x0001] * length)[:length] + [separator] * terminated
        (tmp_path / filename).write_bytes(
            np.array(token_ids, f"<u{id_bytes}").tobytes() + b"\1"
        )

    docs_df = with_file_basename(
        scan_token_files(spark, str(tmp_path), separator, id_bytes, block_ids)
    )
    assert to_sorted_tuples(docs_df) == sorted(expected)
    totals = to_sorted_tuples(compute_token_totals(docs_df))
    assert totals[:2] == [("cut off.bin", 3, 32, 20), ("endless.bin", 1, 14, 14)]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert scan_token_files(spark, str(tmp_path), separator=0).isEmpty()


def test_rejects_separator_outside_token_id_range(spark, tmp_path):
    with pytest.raises(ValueError, match="does not fit"):
        scan_token_files(spark, str(tmp_path), separator=100_000)
