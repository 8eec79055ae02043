"""Count the tokens of each document in flat, unindexed token files.

A token file holds little-endian token ids, with a separator id after each document. It is split
into fixed-size blocks, and tasks run a vectorized search for separators in each. A prefix scan over
one summary row per block then gives the number of documents that ended before each block and the
offset of the last end, which resolves documents that span blocks. Token ids are never shuffled.

Two consecutive separators delimit an empty document. Ids after a file's last separator form a
document that is not `terminated`. Trailing bytes after the last whole id are ignored, and an empty
file or directory produces no rows. Tasks use PyArrow to read byte ranges from shared disks, HDFS or
object stores.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.columns import floor_div
from signalmill.llm.arrays import Lists
from signalmill.operators.ordered import apply_sliced_window, previous_row, running_sum
from signalmill.workspace import materialize

BLOCK_IDS = 4 * 1024 * 1024

_BLOCKS_PER_TASK = 32
_BLOCKS_PER_SLICE = 4096


def scan_token_files(
    spark: SparkSession,
    location: str,
    separator: int,
    id_bytes: int = 2,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Return one row per document in the token files at `location`, with `id_bytes` bytes per id.

    The columns are `file`, `doc_no` and `start` (both zero-based within the file), `n_tokens`
    (excluding the separator) and `terminated` (whether the document ends with a separator).
    """
    if not 0 <= separator < 256**id_bytes:
        raise ValueError(f"the separator {separator} does not fit {id_bytes} bytes")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(block, separator, id_bytes, block_ids)
                ends_array = Lists.from_rows(ends[None]).to_list_array()
                yield batch[row : row + 1].append_column("ends", ends_array)

    blocks = _list_blocks(spark, location, id_bytes, block_ids)
    scanned_df = blocks.mapInArrow(
        scan_partition, f"{blocks.schema.toDDL()}, ends array<bigint>"
    )
    return _assemble_documents(materialize(scanned_df).filter(F.size("ends") > 0))


def compute_token_totals(documents: DataFrame) -> DataFrame:
    """Aggregate scan results by file: document count, total tokens and longest document length."""
    return documents.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _list_blocks(
    spark: SparkSession, location: str, id_bytes: int, block_ids: int
) -> DataFrame:
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    n_ids = floor_div(F.col("length"), id_bytes)
    block_no = F.explode(F.sequence(F.lit(0), floor_div(n_ids - 1, block_ids)))
    blocks = materialize(
        files_df.filter(n_ids > 0).select(
            F.col("_metadata.file_path").alias("file"),
            n_ids.alias("n_ids"),
            block_no.alias("block_no"),
        )
    )
    n_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return blocks.repartition(n_partitions, "file", "block_no")


def _find_document_ends(
    block: dict, separator: int, id_bytes: int, block_ids: int
) -> np.ndarray:
    """Return a block's separator offsets, plus the EOF offset if it ends an unterminated file."""
    start = block["block_no"] * block_ids
    end = min(start + block_ids, block["n_ids"])
    filesystem, path = FileSystem.from_uri(block["file"].replace("s3a://", "s3://", 1))
    with filesystem.open_input_file(path) as file:
        data = file.read_at((end - start) * id_bytes, start * id_bytes)
    is_separator = np.frombuffer(data, f"<u{id_bytes}", end - start) == separator
    is_unterminated = end == block["n_ids"] and not is_separator[-1]
    return start + np.flatnonzero(np.append(is_separator, is_unterminated))


def _assemble_documents(blocks: DataFrame) -> DataFrame:
    n_ends = F.size("ends").alias("n_ends")
    last_end = F.element_at("ends", -1).alias("last_end")
    prefix_df = apply_sliced_window(
        blocks.select("file", "block_no", n_ends, last_end),
        keys=["file"],
        order=["block_no"],
        slice_no=floor_div(F.col("block_no"), _BLOCKS_PER_SLICE),
        n_so_far=running_sum(F.col("n_ends")),
        earlier=previous_row("last_end"),
    )
    prev_last_end = F.array(F.coalesce("earlier.last_end", F.lit(-1)))
    prev_ends = F.slice(F.concat(prev_last_end, "ends"), 1, F.col("n_ends")).alias(
        "previous"
    )
    bounds = F.posexplode(F.arrays_zip(prev_ends, F.col("ends").alias("end")))
    start = F.col("bounds.previous") + 1
    end = F.col("bounds.end")
    return (
        blocks.join(prefix_df, ["file", "block_no"])
        .select("file", "n_ids", "n_so_far", "n_ends", bounds.alias("place", "bounds"))
        .select(
            "file",
            (F.col("n_so_far") - F.col("n_ends") + F.col("place")).alias("doc_no"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("n_ids")).alias("terminated"),
        )
    )
