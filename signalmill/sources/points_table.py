"""Metric points stored in a managed catalog table, partitioned by day."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.columns import sql_text
from signalmill.functions.time import from_micros, instant, to_micros, utc_day
from signalmill.sources.tables import conform_to_schema
from signalmill.workspace import scratch_folder

RETENTION = timedelta(days=30)

# Table property that points to a backup of the retained rows while a partition is rewritten.
_RETAINED_ROWS_KEY = "signalmill.survivors"
_SCHEMA = (
    "seq bigint, ts timestamp, namespace_index double, value double, route_name string, "
    "browse_name string, data_type string, batch bigint, day date"
)


class PointsTable:
    """The metric points table `name`, created in the session catalog if it does not exist.

    The table is managed so that dropping an expired partition also deletes its files.
    Persisting it across applications requires a persistent catalog, such as a Hive metastore.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._may_repeat = spark.catalog.tableExists(name)
        self._run(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({_SCHEMA}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day)"
        )

    def read(self) -> DataFrame:
        return self._current().drop("day", "batch")

    def append(self, points: DataFrame, batch: int) -> None:
        """Append points under the given batch ID.

        The first batch after a restart may be a retry of an interrupted write, so it is
        deduplicated against the points already stored for that batch.
        """
        if self._may_repeat:
            existing_df = self._current().filter(F.col("batch") == batch)
            points = points.join(existing_df, "seq", "left_anti")
        output_df = points.withColumns({"day": utc_day("ts"), "batch": F.lit(batch)})
        conform_to_schema(output_df, _SCHEMA).hint("rebalance", "day").write.insertInto(
            self.name
        )
        self._may_repeat = False

    def expire(self, now: datetime, keep: timedelta = RETENTION) -> None:
        """Delete points older than `now - keep`, scanning only the cutoff day's partition.

        That partition's retained rows are backed up first. If a crash interrupts the overwrite,
        the next call restores them.
        """
        self._restore_survivors()
        cutoff_us = to_micros(now - keep)
        is_retained = F.col("ts") >= instant(cutoff_us)
        cutoff_day = from_micros(cutoff_us).date()
        day_df = self._current().filter(F.col("day") == cutoff_day)
        any_retained, all_retained = day_df.agg(
            F.some(is_retained), F.every(is_retained)
        ).first()
        if any_retained and not all_retained:
            with scratch_folder(self.spark, outlasts_failure=True) as backup_dir:
                day_df.filter(is_retained).hint("rebalance").write.parquet(backup_dir)
                self._alter(
                    f"SET TBLPROPERTIES ('{_RETAINED_ROWS_KEY}' = {sql_text(backup_dir)})"
                )
                self._saved(backup_dir).write.insertInto(self.name, overwrite=True)
                self._alter(f"UNSET TBLPROPERTIES ('{_RETAINED_ROWS_KEY}')")

        first_retained_day = (
            cutoff_day if any_retained else cutoff_day + timedelta(days=1)
        )
        expired = [
            f"PARTITION (day='{day}')"
            for day in self._days()
            if day < first_retained_day
        ]
        if expired:
            self._alter(f"DROP IF EXISTS {', '.join(expired)}")

    def _restore_survivors(self) -> None:
        properties = dict(self._run("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())
        if _RETAINED_ROWS_KEY in properties:
            backup_df = self._saved(properties[_RETAINED_ROWS_KEY])
            existing_df = self._current().filter(
                F.col("day") == backup_df.select("day").first().day
            )
            backup_df.exceptAll(existing_df).write.insertInto(self.name)
            self._alter(f"UNSET TBLPROPERTIES ('{_RETAINED_ROWS_KEY}')")

    def _saved(self, backup_dir: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(backup_dir)

    def _alter(self, clause: str) -> None:
        self._run(f"ALTER TABLE IDENTIFIER(:name) {clause}")

    def _current(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _days(self) -> list[date]:
        """Return the partition dates. With one partition per day, they are safe to collect."""
        partitions = self._run("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        return [
            date.fromisoformat(row.partition.removeprefix("day=")) for row in partitions
        ]

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})
