"""Scheduled refresh of the catalog and the wide tables from the long table."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.time import bucket, instant, add_micros
from signalmill.functions.values import is_valid
from signalmill.model import CATALOG_SCHEMA, RESOLUTIONS, bucket_width
from signalmill.operators import pivot
from signalmill.operators.catalog import HISTORY_SCHEMA, discover_signals, merge_catalog
from signalmill.operators.pivot import Selection
from signalmill.sources.long_table import filter_after_id, is_after_id
from signalmill.sources.pruning import Periods, filter_since
from signalmill.sources.tables import BatchLog, Journal
from signalmill.sources.wide_table import WideTable
from signalmill.workspace import cached


class CatalogTable:
    """Versioned signal catalog. Each refresh that finds new readings writes a new version."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{CATALOG_SCHEMA}, outcome string, n_variants bigint, {HISTORY_SCHEMA}"
        )
        self._versions = BatchLog(spark, path, schema)
        self._progress = Journal(spark, f"{path}/_progress")

    def import_signals(self, signals: DataFrame) -> None:
        """Seed the catalog with signals from an external catalog."""
        default_columns = {"outcome": F.lit("retained"), "n_variants": F.lit(0)}
        self._versions.write(signals.withColumns(default_columns))

    def read(self) -> DataFrame:
        """Return the current catalog. `outcome` records how the last refresh affected each row."""
        return self._versions.latest().drop("as_of", "variants")

    def refresh(self, readings: DataFrame) -> None:
        """Upsert the signals found in readings that arrived since the last refresh."""
        new_readings = filter_after_id(readings, self._progress.read())
        last_id = new_readings.agg(F.max("id")).first()[0]
        if last_id is not None:
            self._versions.write(
                merge_catalog(self._versions.latest(), discover_signals(new_readings))
            )
            self._progress.write(last_id)


def _is_unprocessed(
    table: WideTable, df: DataFrame, selection: Selection, backfill: bool
) -> Column:
    """Return a predicate for rows not yet in `table`: new rows, or new codes to backfill."""
    progress = table.progress.read()
    if progress is None:
        return F.lit(True)
    new_codes = (
        sorted(set(selection.codes) - set(progress["codes"])) if backfill else []
    )
    return is_after_id(df, progress["last_id"]) | pivot.has_code(new_codes)


def _get_distinct_buckets(df: DataFrame, width: int) -> DataFrame:
    return df.select(bucket("ts", width).alias("ts")).distinct()


def _refresh_from_sums(
    table: WideTable,
    sums: DataFrame,
    resolution: str,
    selection: Selection,
    backfill: bool,
) -> None:
    width = bucket_width(resolution)
    if not selection.codes:
        return
    progress = table.progress.read()
    unprocessed = sums.filter(_is_unprocessed(table, sums, selection, backfill))
    last_id, period_starts = unprocessed.agg(F.max("id"), Periods.aggregate()).first()
    if last_id is None:
        return
    periods = Periods(period_starts)
    affected_buckets = _get_distinct_buckets(unprocessed, width)
    if progress is None:
        pivoted = pivot.pivot_means(sums, resolution, selection)
    else:
        pivoted = pivot.pivot_means(
            periods.narrow(sums), resolution, selection, buckets=affected_buckets
        )
        last_id = max(last_id, progress["last_id"])
    table.widen(selection.types)
    table.merge(pivoted, periods=periods, buckets=affected_buckets)
    table.progress.write({"last_id": last_id, "codes": list(selection.codes)})


def refresh_wide(
    table: WideTable,
    readings: DataFrame,
    resolution: str,
    selection: Selection,
    backfill: bool = True,
) -> None:
    """Recompute the buckets that received readings since the last refresh.

    Progress is tracked by id rather than timestamp, so a late reading updates its bucket regardless
    of age. It is committed last, so an interrupted refresh just recomputes the same buckets. With
    `backfill`, the history of newly selected codes is loaded too, at the cost of scanning for it.
    """
    _refresh_from_sums(
        table, pivot.to_partial_sums(readings), resolution, selection, backfill
    )


def resume_wide(
    table: WideTable, readings: DataFrame, resolution: str, selection: Selection
) -> None:
    """Resume a table with no recorded progress, recomputing from its latest bucket (inclusive)."""
    high_water_mark = table.high_water_mark()
    width = bucket_width(resolution)
    pending = filter_since(readings, high_water_mark)
    periods = Periods.of(pending) if selection.codes else Periods([])
    if periods.starts:
        pivoted = pivot.pivot_means(
            pivot.to_partial_sums(pending), resolution, selection
        )
        # Only the latest existing row can be overwritten.
        overlap_buckets = _get_distinct_buckets(
            pending.filter(F.col("ts") < add_micros(instant(high_water_mark), width)),
            width,
        )
        table.widen(selection.types)
        table.merge(pivoted, periods=periods, buckets=overlap_buckets)


def open_wide_table(spark: SparkSession, wide_root: str, resolution: str) -> WideTable:
    """Validate `resolution` and return its wide table under `wide_root`."""
    bucket_width(resolution)
    return WideTable(spark, f"{wide_root}/wide_{resolution.lower()}")


def refresh_all(
    readings: DataFrame,
    catalog: CatalogTable,
    wide_root: str,
    resolutions: Sequence[str] = tuple(RESOLUTIONS),
    by_tier: bool = True,
    valid_only: bool = False,
) -> dict[str, WideTable]:
    """Refresh the catalog, then the wide table for each resolution.

    The affected readings are summed once, at the finest resolution, and every table is rolled up
    from those sums. Each table tracks its own progress, so a restart skips completed work.
    With `valid_only`, error codes are excluded from the means.
    """
    spark = readings.sparkSession
    tables = {name: open_wide_table(spark, wide_root, name) for name in resolutions}
    catalog.refresh(readings)
    signals = catalog.read()
    selections = {
        name: Selection.from_catalog(signals, name, by_tier=by_tier) for name in tables
    }

    if valid_only:
        readings = readings.filter(is_valid())
    is_pending = F.lit(False)
    for name, table in tables.items():
        table.widen(selections[name].types)
        if selections[name].codes:
            is_pending |= _is_unprocessed(
                table, readings, selections[name], backfill=True
            )
    periods = Periods.of(readings.filter(is_pending))
    if not periods.starts:
        return tables

    min_width = min(map(bucket_width, tables))
    with cached(
        pivot.roll_up(pivot.to_partial_sums(periods.narrow(readings)), min_width)
    ) as sums:

        @inheritable_thread_target(spark)
        def refresh_table(name: str) -> None:
            _refresh_from_sums(
                tables[name], sums, name, selections[name], backfill=True
            )

        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(refresh_table, tables))
    return tables
