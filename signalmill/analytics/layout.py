"""Profiling, reconciliation and tier recommendations for wide tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.aggregates import decimal_mean
from signalmill.functions.time import bucket, instant, utc_day
from signalmill.model import MINUTE, RESOLUTIONS, bucket_width
from signalmill.operators.pivot import with_positional_names, unpivot
from signalmill.sources.tables import listing
from signalmill.sources.wide_table import WideColumn, WideTable


def describe_cells(table: WideTable) -> DataFrame:
    """Return the column type, non-null cell count, time range and value range per code."""
    column_info = [(column.label, column.type) for column in table.columns()]
    cell_stats = (
        table.cells()
        .filter(F.col("value").isNotNull())
        .groupBy("code")
        .agg(
            F.count("*").alias("n_cells"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("value").alias("min_cell"),
            F.max("value").alias("max_cell"),
        )
    )
    metadata = listing(table.spark, column_info, "code string, column_type string")
    return metadata.join(cell_stats, "code", "left").fillna({"n_cells": 0})


def describe_columns(
    table: WideTable, added_columns: Collection[WideColumn] = ()
) -> DataFrame:
    """Return the position, type, non-null count and `is_new` flag per column of `table.read()`."""
    wide_df = table.read()
    new_names = {column.name for column in added_columns}
    column_info = [
        (name, ordinal, data_type, name in new_names)
        for ordinal, (name, data_type) in enumerate(wide_df.dtypes, start=1)
    ]
    # One count expression per column would make the aggregation too wide for codegen.
    ordinals_sql = ", ".join(
        f"nvl2(c{i}, {i + 1}, NULL)" for i in range(len(column_info))
    )
    non_null_counts = (
        with_positional_names(wide_df)
        .selectExpr(f"array({ordinals_sql}) AS filled")
        .select(F.explode("filled").alias("column_no"))
        .dropna()
        .groupBy("column_no")
        .count()
    )
    schema = "column_name string, column_no int, column_type string, is_new boolean"
    metadata = listing(table.spark, column_info, schema)
    return metadata.join(non_null_counts, "column_no", "left").select(
        *metadata.columns, F.zeroifnull("count").alias("n_values")
    )


def audit_cells(
    wide_df: DataFrame, readings: DataFrame, resolution: str, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile a wide table against the readings' means, per lower-case column name and day.

    Cells are counted as right, wrong, missing (readings but no value) or unbacked (a value but no
    readings). Readings after the table's latest bucket are still pending and are excluded.
    """
    value_columns = wide_df.columns[1:]
    width_us = bucket_width(resolution)
    end_us = wide_df.agg(F.unix_micros(F.max("ts")) + width_us).first()[0]
    actual = unpivot(wide_df, value_columns, "column_name").dropna()
    expected = (
        readings.filter(
            (F.col("ts") < instant(end_us)) & F.lower("code").isin(value_columns)
        )
        .groupBy(
            bucket("ts", width_us).alias("ts"), F.lower("code").alias("column_name")
        )
        .agg(decimal_mean().alias("mean"))
    )
    within_tolerance = F.abs(F.col("value") - F.col("mean")) <= tolerance
    return (
        actual.join(expected, ["ts", "column_name"], "full")
        .groupBy("column_name", utc_day("ts").alias("day"))
        .agg(
            F.count_if(within_tolerance).alias("n_right"),
            F.count_if(~within_tolerance).alias("n_wrong"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.count_if(F.isnull("mean")).alias("n_unbacked"),
        )
    )


def recommend_tiers(
    readings: DataFrame, catalog: DataFrame, min_fraction: float = 0.9
) -> DataFrame:
    """Recommend the coarsest tier retaining `min_fraction` of each code's finest-tier cell count.

    A finer tier would only add a sparse column to a large table.
    """
    count_cols = {tier: f"n_cells_{tier.lower()}" for tier in RESOLUTIONS}
    finest_tier, *coarser_tiers = RESOLUTIONS
    counts = (
        readings.groupBy("code", bucket("ts", RESOLUTIONS[finest_tier]).alias("ts"))
        .agg(F.count("*").alias("n_readings"))
        .withColumn(count_cols[finest_tier], F.lit(1))
        .withColumn("minute", bucket("ts", MINUTE))
        .repartition("code", "minute")
    )

    def sum_counts() -> list[Column]:
        return [
            F.sum(name).alias(name) for name in counts.columns if name.startswith("n_")
        ]

    for tier in coarser_tiers:
        keys = "code", "minute", bucket("ts", RESOLUTIONS[tier]).alias("ts")
        counts = counts.groupBy(*keys).agg(
            *sum_counts(), F.lit(1).alias(count_cols[tier])
        )
    min_cells = min_fraction * F.col(count_cols[finest_tier])
    recommended_tier = F.coalesce(
        *(
            F.when(F.col(count_cols[tier]) >= min_cells, tier)
            for tier in reversed(count_cols)
        )
    )
    return (
        counts.groupBy("code")
        .agg(*sum_counts())
        .join(
            catalog.select("code", F.col("tier").alias("catalog_tier")), "code", "left"
        )
        .withColumn("advised_tier", recommended_tier)
    )
