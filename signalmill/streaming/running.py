"""Helpers for starting streaming services and replaying archives through them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalmill import filesystem
from signalmill.sources.inputs import default_batch_bytes
from signalmill.sources.tables import BatchLog, Journal
from signalmill.workspace import scratch_folder, scratch_scope

Service = Callable[..., StreamingQuery]


def start(
    writer: DataStreamWriter, checkpoint: str, interval_s: float, once: bool
) -> StreamingQuery:
    """Start a query triggered every `interval_s`. With `once`, process available data and stop."""
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(interval_s * 1000)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval_s: float,
    once: bool,
    batch_logs: Sequence[BatchLog] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Like `start`, but pass each micro-batch and its ID to `batch_handler`.

    A batch retried after a crash keeps its ID. For a new checkpoint, IDs continue after those
    already in `batch_logs`, so new batches are not mistaken for retries.
    """
    batch_id_journal = Journal(stream.sparkSession, f"{checkpoint}/first_batch")
    first_batch_id = batch_id_journal.read()
    if first_batch_id is None:
        first_batch_id = max((log.next_batch() for log in batch_logs), default=0)
        batch_id_journal.write(first_batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, first_batch_id + batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, checkpoint, interval_s, once)


def with_idle_batches(stream: DataFrame) -> DataFrame:
    """Make the stream run a micro-batch on every trigger, even when there is no new data."""
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch")
    empty_stream = (
        rate_reader.load(rowsPerBatch=1, numPartitions=1).filter("value < 0").select()
    )
    return stream.unionByName(empty_stream, allowMissingColumns=True)


def replay(
    spark: SparkSession, service: Service, archive: str, **options: object
) -> None:
    """Run a service with `options` over an entire archive in place, oldest files first."""
    with scratch_folder(spark) as checkpoint:
        query = service(
            spark, source=archive, checkpoint=checkpoint, once=True, **options
        )
        query.awaitTermination()


def replay_in_order(
    spark: SparkSession,
    service: Service,
    archive: str,
    order_col: str,
    **options: object,
) -> None:
    """Like `replay`, for a service that requires its input ordered by `order_col`.

    An archive recorded live is already ordered. One with overlapping file ranges is sorted first.
    """
    df = spark.read.parquet(archive)
    if _files_are_in_order(df, order_col):
        replay(spark, service, archive, **options)
        return
    with scratch_folder(spark) as sorted_path:
        write_in_order(
            df, order_col, sorted_path, filesystem.size_in_bytes(spark, archive)
        )
        replay(spark, service, sorted_path, **options)


def replay_in_stages(
    spark: SparkSession,
    service: Service,
    archive: str,
    order_col: str,
    **options: object,
) -> None:
    """Like `replay_in_order`, but in at least two micro-batches.

    Files cannot be split across batches, so this always writes a sorted copy.
    """
    with scratch_folder(spark) as sorted_path:
        n_bytes = filesystem.size_in_bytes(spark, archive)
        write_in_order(spark.read.parquet(archive), order_col, sorted_path, n_bytes)
        limit = min(
            default_batch_bytes(spark),
            filesystem.size_in_bytes(spark, sorted_path) * 2 // 3,
        )
        replay(spark, service, sorted_path, max_batch_bytes=limit, **options)


def write_in_order(df: DataFrame, order_col: str, folder: str, n_bytes: int) -> None:
    """Write range-partitioned files that a stream reads in `order_col` order, using all cores.

    `n_bytes` is the approximate size of `df`.
    """
    spark = df.sparkSession
    n_batches = max(math.ceil(n_bytes / default_batch_bytes(spark)), 1)
    n_files = n_batches * max(spark.sparkContext.defaultParallelism, 2)
    df.repartitionByRange(n_files, order_col).write.parquet(folder)
    filesystem.set_mtimes_in_name_order(spark, folder)


def _files_are_in_order(df: DataFrame, order_col: str) -> bool:
    """Return whether the files' `order_col` ranges are disjoint and in modification time order."""
    if len(df.inputFiles()) < 2:
        return True
    mtime = F.col("_metadata.file_modification_time").alias("written")
    file_ranges = df.groupBy("_metadata.file_path", mtime).agg(
        F.min(order_col).alias("first"), F.max(order_col).alias("last")
    )
    window = Window.orderBy("first")
    overlaps = F.lag("last").over(window) >= F.col("first")
    is_older = F.lag("written").over(window) >= F.col("written")
    return (
        file_ranges.withColumn("is_misplaced", overlaps | is_older)
        .filter("is_misplaced")
        .isEmpty()
    )
