"""Load service: write scaled messages to the long table, spooling them during outages."""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.time import elapsed_micros
from signalmill.model import (
    FAST_START_SECONDS,
    FLUSH_ROWS,
    FLUSH_SECONDS,
    MESSAGE_LOG_SCHEMA,
    SCALED_TOPIC,
    SECOND,
    NameMapping,
)
from signalmill.operators import loading
from signalmill.session import tune_shuffle_partitions
from signalmill.sources import inputs
from signalmill.sources.long_table import LongTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.spool import Spool, to_records
from signalmill.sources.tables import BatchLog, LiveTable
from signalmill.streaming.running import start_foreach_batch, with_idle_batches
from signalmill.workspace import cached

# How often the service checks whether a flush is due.
CHECK_INTERVAL_SECONDS = 5

_BUFFER_SCHEMA = f"{MESSAGE_LOG_SCHEMA}, buffered_at timestamp, kept_by bigint"
_WRITE_ERRORS = (OSError, Py4JJavaError, PySparkException)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader:
    """Routes each message to the table, the quarantine or, if the table write fails, the spool.

    Payloads are decoded using the spool's `wire_keys`.
    """

    table: LongTable
    quarantine: Quarantine
    spool: Spool
    batch_rows: int = FLUSH_ROWS
    interval_s: float = FLUSH_SECONDS

    @property
    def refusals(self) -> BatchLog:
        return self.quarantine.of_stage("load")

    def has_flushed(self, batch: int) -> bool:
        """Return whether `batch` has been committed to the table or the spool.

        The quarantine batch is written last, so it serves as the commit marker.
        """
        return self.refusals.has(batch)

    def flush(self, messages: DataFrame, batch: int) -> None:
        """Write a batch to the table and replay the spool, or spool the batch on failure."""
        if self.has_flushed(batch):
            return
        if not self.spool.saved.has(batch) and self._store(messages, batch):
            self._replay()
        else:
            self._set_aside(messages, batch)

    def _store(self, messages: DataFrame, batch: int) -> bool:
        validated_df = loading.validate_payloads(messages, self.spool.wire_keys)
        with_origin_df = validated_df.withColumnRenamed("topic", "origin")
        with (
            cached(
                loading.select_output_columns(with_origin_df, "received_at")
            ) as output_df,
            tune_shuffle_partitions(output_df.sparkSession, output_df.count()),
        ):
            complete_df = output_df.filter(loading.is_buffered()).drop("payload")
            batched_df = loading.with_flush_batches(
                complete_df, self.batch_rows, self.interval_s
            )
            with cached(loading.filter_valid(batched_df)) as valid_df:
                is_stored = self._append(valid_df)
            if is_stored:
                self.refusals.write(loading.filter_rejected(output_df), batch)
        return is_stored

    def _set_aside(self, messages: DataFrame, batch: int) -> None:
        with (
            cached(to_records(messages, self.spool.wire_keys)) as records,
            tune_shuffle_partitions(records.sparkSession, records.count()),
        ):
            self.spool.save(
                loading.filter_valid(records), batch, self.batch_rows, self.interval_s
            )
            self.refusals.write(loading.filter_rejected(records), batch)

    def _append(self, df: DataFrame) -> bool:
        try:
            self.table.append(df)
        except _WRITE_ERRORS as error:
            log.warning(
                "the long table refused a batch, which goes to the spool: %s", error
            )
            return False
        return True

    def _replay(self) -> None:
        try:
            self.spool.replay(self.table, self.quarantine)
        except _WRITE_ERRORS as error:
            log.warning("the spool is kept until the next good write: %s", error)


@dataclass(frozen=True)
class MessageBuffer:
    """Buffers messages until their count or the oldest one's age reaches the flush threshold.

    The buffer is saved with the checkpoint to survive crashes, and always holds fewer than the
    loader's `batch_rows`. Until `eager_until` on the monotonic clock, messages flush immediately.
    """

    loader: Loader
    checkpoint: str
    eager_until: float = -math.inf

    def receive(self, batch_df: DataFrame, batch: int) -> None:
        """Add a micro-batch to the buffer and flush it if a threshold is reached."""
        now = F.current_timestamp()
        messages = batch_df.withColumn("buffered_at", now)
        if not self.loader.has_flushed(batch - 1):
            buffered_df = (
                self._kept_by(batch - 1).read().filter(F.col("kept_by") == batch - 1)
            )
            messages = messages.unionByName(buffered_df.drop("kept_by"))

        is_eager = time.monotonic() < self.eager_until
        is_full = F.count("*") >= (1 if is_eager else self.loader.batch_rows)
        is_overdue = (
            elapsed_micros(F.min("buffered_at"), now) >= self.loader.interval_s * SECOND
        )
        if messages.agg(is_full | is_overdue).first()[0]:
            self.loader.flush(messages, batch)
        else:
            self._kept_by(batch).replace(messages.withColumn("kept_by", F.lit(batch)))

    def _kept_by(self, batch: int) -> LiveTable:
        """Return the buffer table for `batch`.

        Two tables alternate, so a retried batch can still read the previous batch's buffer.
        """
        path = f"{self.checkpoint}/buffer_{batch % 2}"
        return LiveTable(self.loader.table.spark, path, _BUFFER_SCHEMA)


def start_load(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    quarantine: str,
    spool: str,
    checkpoint: str,
    source_format: str = "parquet",
    topics: Sequence[str] = (SCALED_TOPIC,),
    wire_keys: NameMapping = None,
    batch_rows: int = FLUSH_ROWS,
    interval_s: float = FLUSH_SECONDS,
    fast_start_s: float = FAST_START_SECONDS,
    table_offline: bool = False,
    max_batch_bytes: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Sanitize scaled messages and append them to the long table, deduplicated by reading key.

    The buffer flushes when it holds `batch_rows` messages or the oldest has waited `interval_s`,
    and on every trigger during the first `fast_start_s`. A backlog is split into flush batches by
    broker timestamp; these are written in parallel and committed atomically, and each row records
    its batch. With `table_offline` (e.g. during maintenance), every flush goes to the spool.
    """
    loader = Loader(
        LongTable(spark, table, read_only=table_offline),
        Quarantine(spark, quarantine),
        Spool(spark, spool, wire_keys),
        batch_rows,
        interval_s,
    )
    eager_until = math.inf if once else time.monotonic() + fast_start_s
    buffer = MessageBuffer(loader, checkpoint, eager_until)
    stream = inputs.stream_messages(
        spark, source, topics, source_format, max_batch_bytes
    )
    trigger_s = min(interval_s, CHECK_INTERVAL_SECONDS)
    sinks = [loader.refusals, loader.spool.saved]
    return start_foreach_batch(
        with_idle_batches(stream), buffer.receive, checkpoint, trigger_s, once, sinks
    )
