"""Batch and streaming readers for samples, messages and readings, with explicit schemas.

Streams process the oldest files first. Each micro-batch reads at most `max_batch_bytes`, or a
single file if that file is larger, so a backlog of any size is processed in bounded batches.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill import filesystem, model
from signalmill.sources.long_table import PARTITION_COLUMNS, LongTable

BATCH_BYTES_SETTING = "spark.signalmill.stream.batchBytes"
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# The minimum split size Spark uses for a file scan.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch for streams that do not set their own."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def repartition_if_small(df: DataFrame, location: str, partition_key: str) -> DataFrame:
    """Repartition a single small file across all cores ahead of expensive per-row work.

    Larger inputs are already read in parallel, so they are not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if not filesystem.is_file(spark, location):
        return df
    is_small = filesystem.size_in_bytes(spark, location) < n_cores * _MIN_SPLIT_BYTES
    return df.repartition(n_cores, partition_key) if is_small else df


def read_samples(spark: SparkSession, location: str) -> DataFrame:
    """Read archived samples from Parquet."""
    return spark.read.schema(model.SAMPLE_SCHEMA).parquet(location)


def read_readings(spark: SparkSession, location: str) -> DataFrame:
    """Load readings from any Parquet layout, including the partition columns for a long table."""
    table = LongTable(spark, location)
    if filesystem.is_file(spark, location) or table.is_empty():
        return spark.read.schema(model.READING_SCHEMA).parquet(location)
    return table.read().select(*model.READING_COLUMNS, *PARTITION_COLUMNS)


def read_messages(spark: SparkSession, location: str, *topics: str) -> DataFrame:
    """Read messages for the given topics from a Parquet message log."""
    messages = spark.read.schema(model.MESSAGE_LOG_SCHEMA).parquet(location)
    return repartition_if_small(
        messages.filter(F.col("topic").isin(*topics)), location, "seq"
    )


def _read_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str,
    max_batch_bytes: int | None,
    **options: bool,
) -> DataFrame:
    if filesystem.is_file(spark, location):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, file_name = posixpath.split(location)
        location = posixpath.join(parent_dir, f"{{{file_name}}}")
    limit = max_batch_bytes or default_batch_bytes(spark)
    return spark.readStream.load(
        location, file_format, schema, maxBytesPerTrigger=limit, **options
    )


def stream_messages(
    spark: SparkSession,
    location: str,
    topics: Sequence[str],
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream messages for the given topics as files arrive in the log. See `read_messages`."""
    # Partition columns cannot be inferred from an empty log, so declare them explicitly.
    schema = model.MESSAGE_LOG_SCHEMA.replace("topic", "batch bigint, topic")
    messages = _read_stream(spark, location, schema, file_format, max_batch_bytes).drop(
        "batch"
    )
    return repartition_if_small(
        messages.filter(F.col("topic").isin(*topics)), location, "seq"
    )


def stream_samples(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream samples from files that a poller adds to a directory in `seq` order."""
    schema = model.SAMPLE_SCHEMA
    return _read_stream(
        spark, location, schema, file_format, max_batch_bytes, recursiveFileLookup=True
    )


def stream_readings(
    spark: SparkSession, location: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream readings from a long table as batches are appended."""
    schema = model.READING_SCHEMA
    return _read_stream(
        spark, location, schema, "parquet", max_batch_bytes, recursiveFileLookup=True
    )


def read_backup_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the `file_name` and `body` of batch backups from a directory or a `.parquet` table."""
    if location.endswith(".parquet"):
        backups = spark.read.schema("file_name string, body string").parquet(location)
        return repartition_if_small(backups, location, "file_name")
    # File names contain timestamps with colons, which Hadoop's checksummed local file system rejects.
    no_checksum_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    files = (
        spark.read.format("binaryFile").options(**no_checksum_options).load(location)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )
