"""Tables backed by plain Parquet directories, with write patterns that make jobs safe to retry.

Each table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill import filesystem
from signalmill.functions.columns import quote_identifier
from signalmill.functions.time import utc_day


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of `schema`, filling missing columns with nulls."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(field.name) if field.name in input_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in StructType.fromDDL(schema)
        )
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def listing(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df`, committing once all tasks have succeeded."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


class BatchLog:
    """An append-only table with atomic, idempotent writes keyed by batch ID.

    Streams pass their micro-batch ID, so a batch retried after a crash is not duplicated.
    With `keeps_order`, a stream reading the log receives each batch's files in partition order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        keeps_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by
        self.keeps_order = keeps_order

    def batches(self) -> list[int]:
        return filesystem.list_partition_numbers(self.spark, self.path, "batch")

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch: int) -> bool:
        return filesystem.exists(self.spark, self._folder(batch))

    def write(self, df: DataFrame, batch: int | None = None) -> None:
        """Write `df` under a batch ID (the next one by default), unless that batch exists."""
        batch = self.next_batch() if batch is None else batch
        if self.has(batch):
            return
        staging_dir = filesystem.staging_path(self.path)
        writer = conform_to_schema(df, self.schema).write.format(self.file_format)
        writer.partitionBy(*self.partition_by).save(staging_dir)
        if self.keeps_order:
            filesystem.set_mtimes_in_name_order(self.spark, staging_dir)
        filesystem.publish(self.spark, staging_dir, self._folder(batch))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [self.path] if batch_ids is None else list(map(self._folder, batch_ids))
        if not paths or not filesystem.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        return reader.load(paths, self.file_format, self.schema).drop("batch")

    def latest(self) -> DataFrame:
        """Read the latest batch, for logs in which each batch is a full table snapshot."""
        return self.read(self.batches()[-1:])

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class LiveTable:
    """A snapshot table of current values, fully overwritten on each update."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table unless `df` is empty. Old rows stay readable while it is computed."""
        snapshot_df = conform_to_schema(df, self.schema).withColumn(
            "state", F.lit("current")
        )
        overwrite_partitions(snapshot_df, self.path, ["state"])

    def read(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("state")


class DailyTable:
    """A table partitioned by UTC day, for results that are fully recomputed if a write fails."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, ts: str = "ts"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.ts = ts

    def days(self) -> list[date]:
        partition_values = filesystem.list_partition_values(
            self.spark, self.path, "day"
        )
        return sorted(map(date.fromisoformat, partition_values))

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given `days` (all by default) without listing files in other partitions."""
        stored_days = self.days()
        selected_days = (
            stored_days if days is None else sorted(set(days) & set(stored_days))
        )
        paths = [f"{self.path}/day={day}" for day in selected_days]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite each day in `df` with one time-sorted file, or several if the day is large."""
        daily_df = df.withColumn("day", utc_day(self.ts)).hint("rebalance", "day")
        overwrite_partitions(
            daily_df.sortWithinPartitions("day", self.ts), self.path, ["day"]
        )


class Journal:
    """Small JSON metadata for a table, such as its progress. Each write creates a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, default: Any = None) -> Any:
        version = self.last_version()
        return self.read_version(version) if version else default

    def read_version(self, version: int) -> Any:
        return json.loads(filesystem.read_text(self.spark, self._file(version)))

    def write(self, value: Any) -> None:
        staging_file = filesystem.staging_path(self.path)
        filesystem.write_text(self.spark, staging_file, json.dumps(value))
        filesystem.publish(
            self.spark, staging_file, self._file(self.last_version() + 1)
        )

    def last_version(self) -> int:
        """Return the latest version, or 0 if there is none.

        Versions are contiguous from 1, so an exponential search avoids a directory listing.
        """

        def is_unused(version: int) -> bool:
            return not filesystem.exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _file(self, version: int) -> str:
        return f"{self.path}/version={version}"


class DayIndex:
    """A manifest of a table's files for each UTC day, which avoids listing the table's history.

    Files are immutable. Each commit writes a new directory and one journal entry containing the
    changed days and a pointer to the latest entry for every other day. The entry takes effect only
    once its directory is published, so a crash mid-commit leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._journal = Journal(spark, f"{path}/_index")

    def next_version(self) -> int:
        return self._journal.last_version() + 1

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._head()["versions"]))

    def summary(self) -> Any:
        """Return the table summary from the latest commit, or None if there are no commits."""
        return self._head()["summary"]

    def read(self, days: Iterable[date] | None = None) -> dict[date, Any]:
        """Return the metadata for the given `days` (all by default), skipping missing days."""
        versions = self._head()["versions"]
        selected_days = sorted(
            versions if days is None else versions.keys() & map(str, days)
        )
        version_ids = {versions[day] for day in selected_days}
        entries = {
            version: self._journal.read_version(version)["days"]
            for version in version_ids
        }
        return {
            date.fromisoformat(day): entries[versions[day]][day]
            for day in selected_days
        }

    def commit(
        self,
        staging_dir: str,
        target_dir: str,
        updates: Mapping[date, Any],
        summary: Any = None,
    ) -> None:
        """Record the per-day `updates` and publish `staging_dir` as `target_dir` in the table."""
        days = {str(day): metadata for day, metadata in updates.items()}
        versions = self._head()["versions"] | dict.fromkeys(days, self.next_version())
        entry = {
            "folder": target_dir,
            "summary": summary,
            "versions": versions,
            "days": days,
        }
        self._journal.write(entry)
        filesystem.publish(self.spark, staging_dir, f"{self.path}/{target_dir}")

    def _head(self) -> dict[str, Any]:
        for version in range(self._journal.last_version(), 0, -1):
            entry = self._journal.read_version(version)
            if filesystem.exists(self.spark, f"{self.path}/{entry['folder']}"):
                return entry
        return {"summary": None, "versions": {}}
