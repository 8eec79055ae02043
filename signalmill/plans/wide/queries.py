"""Queries that build, refresh, merge and describe the catalog and the wide tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.analytics import dashboards, layout
from signalmill.jobs import refresh
from signalmill.operators import pivot
from signalmill.operators.ordered import compute_slice_boundaries
from signalmill.operators.pivot import Selection
from signalmill.plans import data
from signalmill.sources import named_tables
from signalmill.sources.wide_table import WideTable
from signalmill.workspace import new_scratch_path


def _load_selection(
    spark: SparkSession, data_dir: str, resolution: str, **options: bool
) -> Selection:
    catalog = data.table(spark, data_dir, "signal_catalog")
    return Selection.from_catalog(catalog, resolution, **options)


def _copy_catalog(spark: SparkSession, data_dir: str) -> refresh.CatalogTable:
    catalog_copy = refresh.CatalogTable(spark, new_scratch_path(spark, "catalog"))
    catalog_copy.import_signals(data.table(spark, data_dir, "signal_catalog"))
    return catalog_copy


def _copy_wide_table(spark: SparkSession, data_dir: str) -> WideTable:
    source_df = data.table(spark, data_dir, "wide_1s")
    table_copy = WideTable(spark, new_scratch_path(spark, "wide"))
    table_copy.widen(pivot.get_value_column_types(source_df))
    table_copy.merge(source_df)
    return table_copy


def mean_pivot_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second means for the three fastest tiers, pivoted to one column per signal."""
    partial_sums = pivot.to_partial_sums(data.load_readings(spark, data_dir))
    selection = _load_selection(spark, data_dir, "1S", lower_case=True)
    return pivot.sanitize_column_names(pivot.pivot_means(partial_sums, "1S", selection))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the long table's signals into a copy of the catalog and return the result."""
    catalog = _copy_catalog(spark, data_dir)
    catalog.refresh(data.load_readings(spark, data_dir))
    return catalog.read()


def _refresh_in_two_batches(
    spark: SparkSession, data_dir: str, resolution: str
) -> DataFrame:
    """Refresh an empty wide table with the first half of the readings, then with all of them."""
    readings = data.load_readings(spark, data_dir)
    selection = _load_selection(spark, data_dir, resolution)
    table = WideTable(spark, new_scratch_path(spark, "wide"))
    partial_snapshots = [
        readings.filter(F.col("id") <= bound)
        for bound in compute_slice_boundaries(readings, "id", 2)
    ]
    for snapshot in [*partial_snapshots, readings]:
        refresh.refresh_wide(table, snapshot, resolution, selection)
    return table.cells()


def wide_refresh_100ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the 100 ms table (fastest tier) and return its cells."""
    return _refresh_in_two_batches(spark, data_dir, "100mS")


def wide_refresh_500ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the 500 ms table (two tiers) and return its cells."""
    return _refresh_in_two_batches(spark, data_dir, "500mS")


def wide_refresh_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the one-minute table (all four tiers) and return its cells."""
    return _refresh_in_two_batches(spark, data_dir, "1M")


def wide_refresh_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume refreshing the one-second table from its high-water mark and return its cells."""
    table = _copy_wide_table(spark, data_dir)
    selection = _load_selection(spark, data_dir, "1S", lower_case=True)
    refresh.resume_wide(table, data.load_readings(spark, data_dir), "1S", selection)
    return table.cells("column_name")


def refresh_all_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entire scheduled refresh and describe every column of the four wide tables."""
    readings = data.load_readings(spark, data_dir)
    catalog = _copy_catalog(spark, data_dir)
    tables = refresh.refresh_all(readings, catalog, new_scratch_path(spark, "wide"))
    descriptions = [
        layout.describe_cells(table).select(F.lit(resolution).alias("resolution"), "*")
        for resolution, table in tables.items()
    ]
    return reduce(lambda acc, df: acc.union(df), descriptions)


def _build_max_pivot_sql(data_dir: str, resolution: str) -> str:
    long_table = named_tables.parquet_table_identifier(
        data.table_path(data_dir, "readings")
    )
    return pivot.build_max_pivot_sql(long_table, resolution, data.PANEL_CODES)


def _save_max_pivot_table(
    spark: SparkSession, data_dir: str, resolution: str, name: str
) -> DataFrame:
    database = named_tables.create_database(spark, new_scratch_path(spark, "peaks"))
    max_df = spark.sql(_build_max_pivot_sql(data_dir, resolution))
    return named_tables.save_time_sorted_table(max_df, f"{database}.{name}")


def max_pivot_table_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the per-second maximum of each panel signal as a table and return it."""
    return _save_max_pivot_table(spark, data_dir, "1S", "peaks_1s")


def max_pivot_table_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the per-minute maximum of each panel signal as a table and return it."""
    return _save_max_pivot_table(spark, data_dir, "1M", "peaks_1min")


def max_pivot_view_500ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the `peaks_500ms` view with each panel signal's maximum per 500 ms."""
    return named_tables.define_view(
        spark, "peaks_500ms", _build_max_pivot_sql(data_dir, "500mS")
    )


def latest_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of the one-second table."""
    return dashboards.get_latest_rows(data.table(spark, data_dir, "wide_1s"))


def _merge_with_staging(
    spark: SparkSession, data_dir: str, overwrite: bool
) -> DataFrame:
    table = _copy_wide_table(spark, data_dir)
    staged = data.table(spark, data_dir, "wide_1s_staged")
    table.merge(staged, overwrite)
    merged = table.read()
    # Merging an empty staging table is a no-op, so align to get the same output schema either way.
    return pivot.align_wide_schema(
        merged,
        pivot.get_value_column_types(staged) | pivot.get_value_column_types(merged),
    )


def wide_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-second table after upserting the staged rows by timestamp."""
    return _merge_with_staging(spark, data_dir, overwrite=True)


def wide_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-second table after an insert-only merge of the staged time buckets."""
    return _merge_with_staging(spark, data_dir, overwrite=False)


def wide_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the one-second table's schema after adding columns for missing catalog signals."""
    table = _copy_wide_table(spark, data_dir)
    added_columns = table.widen(
        _load_selection(spark, data_dir, "1S", lower_case=True).types
    )
    return layout.describe_columns(table, added_columns)


def wide_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored one-second table against the readings before downstream use."""
    wide_df = data.table(spark, data_dir, "wide_1s")
    return layout.audit_cells(wide_df, data.load_readings(spark, data_dir), "1S")


def tier_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's current tier and the coarsest tier that loses little detail."""
    catalog = data.table(spark, data_dir, "signal_catalog")
    return layout.recommend_tiers(data.load_readings(spark, data_dir), catalog)


def forward_filled_pivot_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel signals per second and forward-fill gaps left by change-only publishing."""
    return dashboards.compute_forward_filled_means(
        data.load_readings(spark, data_dir), data.PANEL_CODES
    )
