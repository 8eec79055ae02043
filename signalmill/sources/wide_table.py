"""A wide table with one row per time bucket and one column per signal, updated by 15-minute period.

The schema is stored alongside the data, so adding a column requires no rewrite: the column reads
as null from files that lack it.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.columns import quote_identifier
from signalmill.operators import pivot
from signalmill.sources.period_table import RESERVED_NAMES, PeriodTable
from signalmill.sources.pruning import Periods
from signalmill.sources.tables import Journal


class WideColumn(NamedTuple):
    """A signal column. `name` equals `label` unless that causes a case-insensitive collision."""

    name: str
    label: str
    type: str


class WideTable:
    """A persisted wide table. `progress` tracks the position of its incremental refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.progress = Journal(spark, f"{path}/_progress")
        self._layout = Journal(spark, f"{path}/_layout")

    def columns(self) -> list[WideColumn]:
        """Return all columns except `ts`, sorted by name."""
        return [WideColumn(*column) for column in self._layout.read(default=[])]

    def widen(self, types: Mapping[str, str]) -> list[WideColumn]:
        """Add and return a column for each new label. Columns are never dropped or retyped."""
        columns = self.columns()
        labels = sorted(set(types) - {column.label for column in columns})
        used_names = ["ts", *RESERVED_NAMES, *(column.name for column in columns)]
        names = pivot.deduplicate_names(labels, used_names)
        new_columns = [
            WideColumn(name, label, types[label]) for name, label in zip(names, labels)
        ]
        if new_columns:
            self._layout.write(sorted(columns + new_columns))
        return new_columns

    def read(self, periods: Periods | None = None) -> DataFrame:
        return self._files().read(periods)

    def retired_files(self) -> list[str]:
        return self._files().retired_files()

    def cells(self, label_col: str = "code") -> DataFrame:
        """Return the table in long format, as produced by `pivot.unpivot`."""
        return pivot.unpivot(
            self.read(), [column.label for column in self.columns()], label_col
        )

    def high_water_mark(self) -> int | None:
        """Return the latest bucket's start in microseconds, scanning only the last period."""
        table = self._files()
        return (
            table.read(table.last_period()).agg(F.unix_micros(F.max("ts"))).first()[0]
        )

    def merge(
        self,
        updates_df: DataFrame,
        overwrite: bool = True,
        periods: Periods | None = None,
        buckets: DataFrame | None = None,
    ) -> None:
        """Upsert rows on `ts` using `pivot.merge_wide`, rewriting only the affected periods.

        The columns of `updates_df` are named by label. Passing its precomputed `periods` and
        `buckets` saves one scan each.
        """
        labels = updates_df.columns
        ts_idx = labels.index("ts")
        if periods is None:
            periods = Periods.of(updates_df.select(updates_df[ts_idx]))
        if not periods.starts:
            return
        self.widen(
            dict(field for i, field in enumerate(updates_df.dtypes) if i != ts_idx)
        )
        by_label = {column.label: column for column in self.columns()}
        names = [
            "ts" if i == ts_idx else by_label[label].name
            for i, label in enumerate(labels)
        ]
        types = {
            column.name: column.type
            for column in by_label.values()
            if column.name in names
        }
        output_df = pivot.align_wide_schema(updates_df.toDF(*names), types)
        table = self._files()
        if table.holds_any(periods):
            output_df = pivot.merge_wide(
                table.read(periods), output_df, overwrite, buckets
            )
        table.replace_periods(output_df)

    def _files(self) -> PeriodTable:
        fields = (
            f"{quote_identifier(column.name)} {column.type}"
            for column in self.columns()
        )
        return PeriodTable(self.spark, self.path, ", ".join(["ts timestamp", *fields]))
