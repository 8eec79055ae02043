"""The long table: a Parquet directory with one row per reading key.

Batches are appended as `upto_id=<last id of the batch>/day=<UTC day>`. Each batch is staged and
committed with a single rename, so appends are atomic and the directory can be read as a stream. An
index tracks the last id and each day's partitions, so an append only reads partitions that overlap
its timestamps.

Compaction and corrections write new partitions to a hidden directory and drop the old ones from the
index. Appended files are immutable, so a stream sees each reading once, as originally appended.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill import filesystem
from signalmill.functions.time import from_micros, utc_day
from signalmill.model import READING_SCHEMA
from signalmill.operators.loading import (
    filter_to_matching_timestamps,
    deduplicate_new_readings,
)
from signalmill.session import tune_shuffle_partitions
from signalmill.sources.pruning import Periods
from signalmill.sources.tables import DayIndex, conform_to_schema, listing

# Lineage columns: the row's source topic or file, its position in that source, and its flush batch.
LINEAGE_SCHEMA = "origin string, seq bigint, window_start timestamp, batch_no int"
STORED_SCHEMA = f"{READING_SCHEMA}, {LINEAGE_SCHEMA}"
PARTITION_COLUMNS = ["upto_id", "day"]
ROWS_PER_FILE = 5_000_000

_REWRITTEN = "_rewritten"


class DayPartition(NamedTuple):
    """Metadata for one day's files under `folder`, whose ids are all at most `upto_id`."""

    folder: str
    upto_id: int
    first_us: int
    last_us: int
    n_readings: int

    @property
    def day(self) -> date:
        return from_micros(self.first_us).date()


class TableNotWritableError(OSError):
    """Raised when the table is not currently accepting writes."""


def is_after_id(readings: DataFrame, last_id: int | None) -> Column:
    """Return a predicate for `id > last_id`, which is always true if `last_id` is None.

    On a long table, the predicate also prunes the partitions of earlier batches.
    """
    if last_id is None:
        return F.lit(True)
    id_filter = F.col("id") > last_id
    return (
        id_filter & (F.col("upto_id") > last_id)
        if "upto_id" in readings.columns
        else id_filter
    )


def filter_after_id(readings: DataFrame, last_id: int | None) -> DataFrame:
    """Return the readings stored after `last_id`."""
    return readings.filter(is_after_id(readings, last_id))


class LongTable:
    """A long-format table of readings. `read_only` rejects all writes, e.g. during maintenance."""

    def __init__(self, spark: SparkSession, path: str, read_only: bool = False):
        self.spark = spark
        self.path = path
        self.read_only = read_only
        self._index = DayIndex(spark, path)

    def last_id(self) -> int:
        return self._index.summary() or 0

    def is_empty(self) -> bool:
        return self._index.summary() is None

    def parts(self, days: Iterable[date] | None = None) -> list[DayPartition]:
        """Return the active partitions for `days`, or for all days if None."""
        return [
            DayPartition(*part)
            for parts in self._index.read(days).values()
            for part in parts
        ]

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Return the readings with their lineage and partition columns.

        If given, `periods` prunes the scan, but rows outside those periods may still be returned.
        """
        if periods is None:
            return self._read_parts(self.parts())
        parts = self.parts(periods.days)
        overlapping_parts = [
            part for part in parts if periods.touch(part.first_us, part.last_us)
        ]
        return periods.narrow(self._read_parts(overlapping_parts))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return readings matching the timestamps in `df`, scanning only the relevant periods."""
        if self.is_empty():
            return self.read().limit(0)
        return filter_to_matching_timestamps(self.read(Periods.of(df)), df)

    def import_readings(self, readings: DataFrame) -> None:
        """Load readings that already have ids into an empty table as a single batch."""
        self._check_empty()
        self._add_batch(
            readings.withColumn("day", utc_day("ts")).hint("rebalance", "day")
        )

    def import_batches(self, readings: DataFrame) -> None:
        """Like `import_readings`, but preserve the batch boundaries given by `upto_id`.

        These batches are treated as historical data, so streaming readers skip them.
        """
        self._check_empty()
        last_id = readings.agg(F.max("upto_id")).first()[0]
        df = readings.withColumn("day", utc_day("ts")).hint(
            "rebalance", *PARTITION_COLUMNS
        )
        self._replace([], df, last_id)

    def append(self, df: DataFrame, order: Sequence[str] = ("seq",)) -> None:
        """Append rows with new reading keys, deduplicating to the first row per key by `order`.

        Appends are idempotent, which makes every writer safe to restart. `df` is evaluated
        several times, so it should be cached.
        """
        self._check_writable()
        incoming_df = conform_to_schema(df, STORED_SCHEMA)
        new_readings = deduplicate_new_readings(incoming_df, self.read_near(df), order)
        self._add_numbered(new_readings, order, df.count())

    def append_new(self, df: DataFrame, order: Sequence[str] = ("seq",)) -> None:
        """Append rows whose reading keys are known to be new. Ids follow `order`, with gaps."""
        self._check_writable()
        self._add_numbered(df, order, df.count())

    def replace_values(self, updates: DataFrame) -> None:
        """Atomically update `value` for the rows identified by `id`, `upto_id` and `day`.

        Only the affected partitions are rewritten.
        """
        self._check_writable()
        partition_keys = set(
            map(tuple, updates.select(PARTITION_COLUMNS).distinct().collect())
        )
        candidate_parts = self.parts(day for _, day in partition_keys)
        parts = [
            part
            for part in candidate_parts
            if (part.upto_id, part.day) in partition_keys
        ]
        if parts:
            updated_df = (
                self._read_parts(parts)
                .join(
                    updates.select("id", F.col("value").alias("new_value")),
                    "id",
                    "left",
                )
                .withColumn("value", F.coalesce("new_value", "value"))
            )
            self._replace(
                parts, updated_df.hint("rebalance", *PARTITION_COLUMNS), self.last_id()
            )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[date]:
        """Compact each day except the latest into one partition and return the compacted days.

        Readings are unchanged and the new partition takes the maximum `upto_id` of those it
        replaces, so refresh checkpoints stay valid. Late-arriving readings can still be appended.
        """
        self._check_writable()
        closed_days = self._index.read(self._index.days()[:-1])
        to_compact = {
            day: [DayPartition(*p) for p in parts]
            for day, parts in closed_days.items()
            if parts[1:]
        }
        if not to_compact:
            return []
        plan, n_tasks = [], 0
        for day, parts in to_compact.items():
            n_files = math.ceil(sum(part.n_readings for part in parts) / rows_per_file)
            plan.append((day, max(part.upto_id for part in parts), n_tasks, n_files))
            n_tasks += n_files
        plan_df = listing(
            self.spark, plan, "day date, upto_id bigint, first_task int, n_files int"
        )
        old_parts = [part for parts in to_compact.values() for part in parts]
        # The plan has one row per day, so it is small enough to broadcast.
        merged_df = (
            self._read_parts(old_parts)
            .drop("upto_id")
            .join(F.broadcast(plan_df), "day")
        )
        partition_id = F.col("first_task") + F.pmod(F.hash("id"), "n_files")
        self._replace(
            old_parts, merged_df.repartitionById(n_tasks, partition_id), self.last_id()
        )
        return list(to_compact)

    def retired_files(self) -> list[str]:
        """List obsolete files only a lagging stream could need. The table never deletes them."""
        if not filesystem.exists(self.spark, f"{self.path}/{_REWRITTEN}"):
            return []
        reader = self.spark.read.schema(STORED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        all_versions_df = reader.parquet(self.path, f"{self.path}/{_REWRITTEN}/*")
        return sorted(set(all_versions_df.inputFiles()) - set(self.read().inputFiles()))

    def _check_writable(self) -> None:
        if self.read_only:
            raise TableNotWritableError(f"{self.path} is read-only")
        if self.is_empty() and filesystem.list_partition_values(
            self.spark, self.path, "upto_id"
        ):
            raise TableNotWritableError(
                f"{self.path} has batches but no index; import it into a new table"
            )

    def _check_empty(self) -> None:
        self._check_writable()
        if not self.is_empty():
            raise FileExistsError(f"{self.path} holds readings already")

    def _read_parts(self, parts: Sequence[DayPartition]) -> DataFrame:
        def read(base_path: str, selected_parts: Iterable[DayPartition]) -> DataFrame:
            paths = [
                f"{self.path}/{part.folder}/day={part.day}" for part in selected_parts
            ]
            reader = self.spark.read.schema(
                f"{STORED_SCHEMA}, upto_id bigint, day date"
            )
            if paths:
                reader = reader.option("basePath", base_path)
            return reader.parquet(*paths).drop("version")

        rewritten = [part for part in parts if part.folder.startswith(_REWRITTEN)]
        df = read(self.path, sorted(set(parts) - set(rewritten)))
        return (
            df.union(read(f"{self.path}/{_REWRITTEN}", rewritten)) if rewritten else df
        )

    def _add_numbered(self, df: DataFrame, order: Sequence[str], max_rows: int) -> None:
        with_ids_df = (
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .withColumn("id", F.monotonically_increasing_id() + (self.last_id() + 1))
        )
        with tune_shuffle_partitions(df.sparkSession, max_rows):
            self._add_batch(with_ids_df.withColumn("day", utc_day("ts")))

    def _add_batch(self, df: DataFrame) -> None:
        with filesystem.staging(self.spark, self.path) as staging_dir:
            written_parts = self._write(df, staging_dir, ["day"], F.max("id"))
            if written_parts:
                last_id = max(part.upto_id for part in written_parts)
                folder = f"upto_id={last_id}"
                parts = [
                    part._replace(folder=folder, upto_id=last_id)
                    for part in written_parts
                ]
                self._index.commit(
                    staging_dir, folder, self._days_after([], parts), last_id
                )

    def _replace(
        self, old_parts: Sequence[DayPartition], df: DataFrame, last_id: int
    ) -> None:
        folder = f"{_REWRITTEN}/version={self._index.next_version()}"
        with filesystem.staging(self.spark, self.path) as staging_dir:
            written_parts = self._write(
                df, staging_dir, PARTITION_COLUMNS, F.max("upto_id")
            )
            new_parts = [
                part._replace(folder=f"{folder}/upto_id={part.upto_id}")
                for part in written_parts
            ]
            if new_parts:
                self._index.commit(
                    staging_dir, folder, self._days_after(old_parts, new_parts), last_id
                )

    def _write(
        self,
        df: DataFrame,
        staging_dir: str,
        partition_cols: Sequence[str],
        upto_id: Column,
    ) -> list[DayPartition]:
        """Write `df` sorted by timestamp and return metadata for the resulting partitions."""
        types = {"upto_id": "bigint", "day": "date"}
        schema = ", ".join(
            [STORED_SCHEMA, *(f"{name} {types[name]}" for name in partition_cols)]
        )
        sorted_df = conform_to_schema(df, schema).sortWithinPartitions(
            *partition_cols, "ts"
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(staging_dir)
        ts_bounds = F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
        by_partition = (
            self.spark.read.schema(schema).parquet(staging_dir).groupBy(*partition_cols)
        )
        partition_stats = by_partition.agg(upto_id, *ts_bounds, F.count("*")).collect()
        return [
            DayPartition(staging_dir, *row[len(partition_cols) :])
            for row in partition_stats
        ]

    def _days_after(
        self, old: Sequence[DayPartition], new: Sequence[DayPartition]
    ) -> dict[date, list[DayPartition]]:
        parts_by_day = {part.day: [] for part in new}
        for part in sorted(set(self.parts(parts_by_day)) - set(old) | set(new)):
            parts_by_day[part.day].append(part)
        return parts_by_day
