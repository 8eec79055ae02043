"""A table of time buckets where each write atomically overwrites whole 15-minute periods.

Each write creates a new version in separate files. The index tracks the periods for which each file
is still active, so an update only rewrites the affected periods and a crash cannot lose stored rows.
"""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill import filesystem
from signalmill.functions.columns import floor_to
from signalmill.functions.time import from_micros, utc_day
from signalmill.sources.pruning import PERIOD, Periods
from signalmill.sources.tables import DayIndex

# Temporary columns added during reads. Stored columns must not use these names.
RESERVED_NAMES = ("_version", "_stamp")


class PeriodTable:
    """A table with the given `schema`, divided into 15-minute periods by the `ts` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, ts: str = "ts"):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.ts = ts
        self._index = DayIndex(spark, path)

    def holds_any(self, periods: Periods) -> bool:
        return bool(self._current_files(periods))

    def last_period(self) -> Periods:
        last_day_entries = self._index.read(self._index.days()[-1:]).values()
        return Periods([max(map(max, files.values())) for files in last_day_entries])

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the rows in `periods`, or all rows if None, without listing unrelated files."""
        files = self._current_files(periods)
        if not files:
            return self.spark.read.schema(self.schema).parquet()
        reader = self.spark.read.schema(f"{self.schema}, _version bigint")
        df = reader.option("basePath", f"{self.path}/_versions").parquet(
            *(f"{self.path}/{file}" for file in files)
        )
        if periods is not None:
            df = df.filter(periods.may_hold(self.ts))
        # Period starts are multiples of PERIOD, leaving room to encode the version in the same key.
        version_key = floor_to(F.unix_micros(self.ts), PERIOD) + F.col("_version")
        active_keys = {
            start + _parse_file_version(file)
            for file, starts in files.items()
            for start in starts
        }
        is_active = f"_stamp IN ({', '.join(map(str, active_keys))})"
        return (
            df.select("*", version_key.alias("_stamp"))
            .filter(is_active)
            .drop(*RESERVED_NAMES)
        )

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite every 15-minute period that has rows in `df`."""
        folder = f"_versions/_version={self._index.next_version()}"
        with filesystem.staging(self.spark, self.path) as staging_dir:
            by_day = df.select("*", utc_day(self.ts).alias("_stamp")).hint(
                "rebalance", "_stamp"
            )
            by_day.drop("_stamp").sortWithinPartitions(self.ts).write.parquet(
                staging_dir
            )
            timestamps = self.spark.read.schema(f"{self.ts} timestamp").parquet(
                staging_dir
            )
            file_periods = (
                timestamps.groupBy("_metadata.file_name")
                .agg(Periods.aggregate(self.ts))
                .collect()
            )
            if file_periods:
                files = {f"{folder}/{name}": starts for name, starts in file_periods}
                self._index.commit(staging_dir, folder, self._days_after(files))

    def retired_files(self) -> list[str]:
        """List obsolete files that readers no longer need. The table never deletes them."""
        if not self._index.days():
            return []
        all_versions_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/_versions/*"
        )
        return sorted(set(all_versions_df.inputFiles()) - set(self.read().inputFiles()))

    def _current_files(self, periods: Periods | None) -> dict[str, list[int]]:
        active_files = {}
        for files in self._index.read(periods and periods.days).values():
            for file, starts in files.items():
                if matching_starts := [
                    start
                    for start in starts
                    if periods is None or periods.touch(start, start)
                ]:
                    active_files.setdefault(file, []).extend(matching_starts)
        return active_files

    def _days_after(
        self, new_files: dict[str, list[int]]
    ) -> dict[date, dict[str, list[int]]]:
        """Return each affected day's file-to-periods mapping after applying `new_files`."""
        replaced_starts = {start for starts in new_files.values() for start in starts}
        files_by_day = {day: {} for day in Periods(sorted(replaced_starts)).days}
        for day, files in self._index.read(files_by_day).items():
            remaining = {
                file: sorted(set(starts) - replaced_starts)
                for file, starts in files.items()
            }
            files_by_day[day] = {
                file: starts for file, starts in remaining.items() if starts
            }
        for file, starts in new_files.items():
            for start in starts:
                files_by_day[from_micros(start).date()].setdefault(file, []).append(
                    start
                )
        return files_by_day


def _parse_file_version(file: str) -> int:
    return int(re.search(r"_version=(\d+)/", file)[1])
