"""Batch job entry points for schedulers and the CLI, taking paths and table names."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from signalmill.analytics import dashboards, health, quality
from signalmill.jobs import backups, refresh
from signalmill.jobs.reprocess import reprocess
from signalmill.jobs.warehouse import Warehouse
from signalmill.learning.faults import fault_windows
from signalmill.learning.releases import ModelRegistry
from signalmill.model import (
    FLUSH_ROWS,
    MAX_GAP,
    RAW_TOPIC,
    RESOLUTIONS,
    SECOND,
    NameMapping,
)
from signalmill.operators import pivot, points
from signalmill.plans.index import all_queries
from signalmill.sources import inputs, named_tables, plant_lists
from signalmill.sources.database import DatabaseTable
from signalmill.sources.long_table import ROWS_PER_FILE, LongTable
from signalmill.sources.points_table import RETENTION, PointsTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.spool import Spool
from signalmill.sources.tables import listing
from signalmill.sources.wide_table import WideTable
from signalmill.streaming.metrics import open_line_files
from signalmill.workspace import materialize


def import_readings(spark: SparkSession, *, source: str, table: str) -> None:
    """Initialize a long table from existing readings."""
    LongTable(spark, table).import_readings(inputs.read_readings(spark, source))


def compact_readings(
    spark: SparkSession, *, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact small batches in the long table's closed day partitions and return those days."""
    compacted_days = LongTable(spark, table).compact(rows_per_file)
    return listing(spark, zip(compacted_days), "day date")


def list_retired(
    spark: SparkSession, *, table: str, wide: str | None = None
) -> DataFrame:
    """List the files superseded by compaction, corrections and refreshes.

    They are safe to delete once no running query or lagging stream reads them.
    """
    files = LongTable(spark, table).retired_files()
    for resolution in RESOLUTIONS if wide else ():
        files += refresh.open_wide_table(spark, wide, resolution).retired_files()
    return listing(spark, zip(files), "file string")


def import_catalog(spark: SparkSession, *, source: str, catalog: str) -> None:
    """Initialize the signal catalog from an external catalog stored as Parquet."""
    refresh.CatalogTable(spark, catalog).import_signals(spark.read.parquet(source))


def refresh_catalog(spark: SparkSession, *, table: str, catalog: str) -> DataFrame:
    """Upsert the signals from new readings into the catalog."""
    catalog_table = refresh.CatalogTable(spark, catalog)
    catalog_table.refresh(inputs.read_readings(spark, table))
    return catalog_table.read()


def refresh_tables(
    spark: SparkSession,
    *,
    table: str,
    catalog: str,
    wide: str,
    resolutions: Sequence[str] = tuple(RESOLUTIONS),
    by_tier: bool = True,
    valid_only: bool = False,
) -> None:
    """Refresh the catalog and the wide table for each resolution. Run this every few minutes.

    With `by_tier`, each wide table includes signals from its own tier and finer tiers; otherwise
    it includes all signals. With `valid_only`, error codes are excluded from the means.
    """
    df = inputs.read_readings(spark, table)
    catalog_table = refresh.CatalogTable(spark, catalog)
    refresh.refresh_all(df, catalog_table, wide, resolutions, by_tier, valid_only)


def merge_wide(
    spark: SparkSession, *, source: str, output: str, overwrite: bool = True
) -> None:
    """Upsert rows into a wide table by timestamp. Without `overwrite`, only insert missing rows."""
    WideTable(spark, output).merge(spark.read.parquet(source), overwrite)


def resume_wide(
    spark: SparkSession,
    *,
    table: str,
    catalog: str,
    output: str,
    resolution: str = "1S",
) -> None:
    """Resume loading an imported wide table with lowercase columns from its latest bucket."""
    catalog_df = refresh.CatalogTable(spark, catalog).read()
    selection = pivot.Selection.from_catalog(catalog_df, resolution, lower_case=True)
    readings_df = inputs.read_readings(spark, table)
    refresh.resume_wide(WideTable(spark, output), readings_df, resolution, selection)


def keep_peaks(
    spark: SparkSession,
    *,
    table: str,
    peaks_table: str,
    codes: Sequence[str],
    resolution: str = "1S",
    as_view: bool = False,
) -> None:
    """Save the maximum value per bucket for the given signal codes as a named table or view.

    Like a stream, the view shows the readings as they were appended, without later corrections.
    """
    if as_view:
        query = pivot.build_max_pivot_sql(
            named_tables.parquet_table_identifier(table), resolution, codes
        )
        named_tables.define_view(spark, peaks_table, query, temporary=False)
    else:
        tables = {"readings": inputs.read_readings(spark, table)}
        query = pivot.build_max_pivot_sql("readings", resolution, codes)
        peaks_df = named_tables.run_sql(spark, tables, query)
        named_tables.save_time_sorted_table(peaks_df, peaks_table)


def replay_spool(
    spark: SparkSession,
    *,
    spool: str,
    table: str,
    quarantine: str,
    wire_keys: NameMapping = None,
) -> DataFrame:
    """Replay a stopped load service's spool into the long table and list the retired batches."""
    batch_spool = Spool(spark, spool, wire_keys)
    batch_spool.replay(LongTable(spark, table), Quarantine(spark, quarantine))
    return batch_spool.retired.read()


def replay_backups(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    ledger: str,
    quarantine: str,
    wire_keys: NameMapping = None,
) -> DataFrame:
    """Replay a directory of `backup_*.json` message arrays and return each file's status."""
    replay_ledger = backups.open_ledger(spark, ledger)
    backups.replay_backup_files(
        inputs.read_backup_files(spark, source),
        LongTable(spark, table),
        replay_ledger,
        Quarantine(spark, quarantine),
        wire_keys,
    )
    return replay_ledger.latest()


def reprocess_raw(
    spark: SparkSession, *, source: str, rules: str, table: str, quarantine: str
) -> DataFrame:
    """Rescale archived raw messages with the current rules and merge them into the long table."""
    return reprocess(
        inputs.read_messages(spark, source, RAW_TOPIC),
        plant_lists.read_rules(spark, rules),
        LongTable(spark, table),
        Quarantine(spark, quarantine),
    )


def expire_points(
    spark: SparkSession,
    *,
    points_table: str,
    now: datetime | None = None,
    keep_days: float = RETENTION.days,
) -> None:
    """Delete metric points older than `keep_days` as of `now` (default: the current time)."""
    PointsTable(spark, points_table).expire(
        now or datetime.now(UTC), timedelta(days=keep_days)
    )


def export_lines(
    spark: SparkSession,
    *,
    points_table: str,
    lines: str,
    measurement: str = points.MEASUREMENT,
) -> None:
    """Export the stored metric points as line protocol for a time-series database."""
    open_line_files(spark, lines).write(
        points.to_line_protocol(spark.table(points_table), measurement)
    )


def export_database(
    spark: SparkSession,
    *,
    table: str,
    url: str,
    name: str = "readings",
    properties: Mapping[str, str] | None = None,
    batch_rows: int = FLUSH_ROWS,
) -> DataFrame:
    """Export the readings missing from a JDBC table and return that table's control totals."""
    df = inputs.read_readings(spark, table)
    target = DatabaseTable(spark, url, name, properties)
    target.export(df, batch_rows)
    return quality.control_totals(target.read(like=df))


def export_warehouse(spark: SparkSession, *, table: str, output: str) -> None:
    """Export the long table as a series dimension and an hourly fact table."""
    Warehouse(spark, output).export(inputs.read_readings(spark, table))


def check_liveness(
    spark: SparkSession,
    *,
    table: str,
    config: str,
    now: datetime | None = None,
    max_silence_s: float = MAX_GAP / SECOND,
) -> DataFrame:
    """Report each configured signal as live, silent or never seen.

    Liveness is evaluated as of `now`, which defaults to the latest reading's timestamp.
    """
    readings_df = inputs.read_readings(spark, table)
    settings = plant_lists.read_settings(spark, config)
    return health.liveness(readings_df, settings, now, round(max_silence_s * SECOND))


def show_recent(
    spark: SparkSession,
    *,
    table: str,
    names: Sequence[str],
    now: datetime | None = None,
    lookback_s: float = 10,
    limit: int = 10,
) -> DataFrame:
    """List the most recent readings for the given browse names.

    The lookback window ends at `now`, which defaults to the latest reading's timestamp.
    """
    df = inputs.read_readings(spark, table)
    return dashboards.get_recent_readings(
        df, names, now, round(lookback_s * SECOND), limit
    )


def run_sql(
    spark: SparkSession,
    *,
    text: str,
    table: str,
    catalog: str | None = None,
    wide: str | None = None,
) -> DataFrame:
    """Run a SQL query against `readings`, `signal_catalog`, and `wide_100ms` through `wide_1m`."""
    tables = {"readings": inputs.read_readings(spark, table)}
    if catalog:
        tables["signal_catalog"] = refresh.CatalogTable(spark, catalog).read()
    for resolution in RESOLUTIONS if wide else ():
        tables[f"wide_{resolution.lower()}"] = refresh.open_wide_table(
            spark, wide, resolution
        ).read()
    return named_tables.run_sql(spark, tables, text)


def retrain(spark: SparkSession, *, table: str, feedback: str, output: str) -> None:
    """Retrain the fault model on new feedback, promote it if it improves, and save predictions."""
    windows_df = materialize(fault_windows(inputs.read_readings(spark, table)))
    registry = ModelRegistry(spark, output)
    registry.retrain(windows_df, spark.read.parquet(feedback))
    registry.predict(windows_df)


def run_query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a predefined query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    return queries[name](spark, data)
