"""Convert between long format (one row per reading) and wide format (one column per code)."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import quote_identifier, sql_text
from signalmill.functions.time import bucket
from signalmill.model import RESOLUTIONS, bucket_width, get_tiers_for_resolution

NUMERIC_DATA_TYPES = ("Float", "Boolean")


@dataclass(frozen=True)
class Selection:
    """The signal codes included in a wide table, and the column type for each label.

    A label is the code itself or, with `lower_case`, the lowercased code, which merges codes
    that differ only by case.
    """

    codes: Sequence[str]
    types: Mapping[str, str]
    lower_case: bool = False

    @classmethod
    def of_codes(cls, codes: Iterable[str]) -> "Selection":
        """Select a fixed list of codes as double columns with lowercase names."""
        codes = sorted(codes)
        return cls(codes, {code.lower(): "double" for code in codes}, lower_case=True)

    @classmethod
    def from_catalog(
        cls,
        catalog: DataFrame,
        resolution: str,
        lower_case: bool = False,
        by_tier: bool = True,
    ) -> "Selection":
        """Select catalog codes whose tier is `resolution` or finer; any tier if not `by_tier`."""
        tiers = get_tiers_for_resolution(resolution) if by_tier else list(RESOLUTIONS)
        is_numeric = F.col("data_type").isin(*NUMERIC_DATA_TYPES)
        # The codes become column names in the query plan, so the driver needs them anyway.
        signals = sorted(
            catalog.filter(F.col("tier").isin(tiers))
            .select(
                "code",
                (F.lower("code") if lower_case else F.col("code")).alias("label"),
                F.when(is_numeric, "double").otherwise("string").alias("type"),
            )
            .collect()
        )
        types = {}
        for signal in signals:
            types.setdefault(signal.label, signal.type)
        return cls([signal.code for signal in signals], types, lower_case)

    @property
    def labels(self) -> list[str]:
        return sorted(self.types)

    def label(self) -> Column:
        """Return the label for a row's `code`, or null if the code is not selected."""
        code = F.col("code")
        return F.when(has_code(self.codes), F.lower(code) if self.lower_case else code)


def has_code(codes: Iterable[str]) -> Column:
    """Return whether a row's `code` exactly matches one of `codes`."""
    in_list = ", ".join(map(sql_text, codes))
    return F.expr(f"code IN ({in_list})") if in_list else F.lit(False)


def to_partial_sums(readings: DataFrame) -> DataFrame:
    """Convert readings to the partial sums that `roll_up` and `pivot_means` expect."""
    return readings.withColumns({"total": F.col("value"), "n_readings": F.lit(1)})


def roll_up(partial_sums: DataFrame, width: int) -> DataFrame:
    """Aggregate partial sums by bucket and code, keeping the maximum `id` of each group.

    Unlike means, partial sums can be rolled up exactly into coarser buckets.
    """
    return partial_sums.groupBy(bucket("ts", width).alias("ts"), "code").agg(
        F.sum("total").alias("total"),
        F.sum("n_readings").alias("n_readings"),
        F.max("id").alias("id"),
    )


def pivot_means(
    partial_sums: DataFrame,
    resolution: str,
    selection: Selection,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Pivot to one row per non-empty bucket, with `ts` and the arithmetic mean for each label.

    Readings are pre-aggregated to one sum per cell before the first shuffle. Unselected codes
    collapse to one sum per bucket, so the bucket still gets a row. If `buckets` is given, the
    output is restricted to its `ts` values.
    """
    cells = roll_up(
        partial_sums.withColumn("code", selection.label()), bucket_width(resolution)
    )
    if buckets is not None:
        cells = cells.join(buckets, "ts")
    means = cells.withColumn(
        "mean", F.col("total").cast("double") / F.col("n_readings")
    )
    # Repartition while still in long format; a partial pivot would shuffle sparse wide rows.
    wide_df = (
        means.repartition("ts")
        .groupBy("ts")
        .pivot("code", selection.labels)
        .max("mean")
    )
    return wide_df.toDF("ts", *selection.labels)


def build_max_pivot_sql(table: str, resolution: str, codes: Iterable[str]) -> str:
    """Build SQL that pivots a few codes to their maximum value per bucket, in one aggregation."""
    micros = "unix_micros(ts)"
    agg_exprs = ", ".join(
        f"max(value) FILTER (WHERE code = {sql_text(code)}) AS {quote_identifier(code.lower())}"
        for code in sorted(codes, key=str.lower)
    )
    bucket_start = (
        f"timestamp_micros({micros} - pmod({micros}, {bucket_width(resolution)}))"
    )
    return f"SELECT {bucket_start} AS ts, {agg_exprs} FROM {table} GROUP BY ALL"


def _case_variants(name: str) -> set[str]:
    """Return the forms Spark compares: lowercased, and uppercased then lowercased per character."""
    upper_chars = (char.upper() if len(char.upper()) == 1 else char for char in name)
    return {name.lower(), "".join(char.lower()[0] for char in upper_chars)}


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append underscores to names that are empty or would collide case-insensitively in Spark."""
    unique_names = []
    seen = set().union(*map(_case_variants, reserved))
    for name in names:
        while not name or _case_variants(name) & seen:
            name += "_"
        seen |= _case_variants(name)
        unique_names.append(name)
    return unique_names


def sanitize_column_names(wide_df: DataFrame) -> DataFrame:
    """Restrict column names to ASCII letters, digits and underscores, as most tools require.

    A renamed column keeps its original name as its comment.
    """
    sanitized_names = deduplicate_names(
        re.sub(r"\W", "_", name, flags=re.ASCII) for name in wide_df.columns
    )
    return wide_df.toDF(*sanitized_names).select(
        *(
            new if new == old else F.col(new).alias(new, metadata={"comment": old})
            for old, new in zip(wide_df.columns, sanitized_names)
        )
    )


def with_positional_names(wide_df: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1 and so on, so they are safe to use in SQL text.

    Codes can contain any character, and Spark substitutes `${...}` even in a quoted identifier.
    """
    return wide_df.toDF(*(f"c{i}" for i in range(len(wide_df.columns))))


def unpivot(
    wide_df: DataFrame, labels: Sequence[str], label_col: str = "code"
) -> DataFrame:
    """Unpivot to one row per non-null cell, with `ts`, the label and the numeric `value`.

    `labels` names the columns after `ts`. An all-null row yields the label '' and a null value.
    """
    casts = ", ".join(f"try_cast(c{i + 1} AS double)" for i in range(len(labels)))
    cells, position = F.col("cells"), F.col("place")
    label_array = F.expr(f"array({', '.join(map(sql_text, [*labels, '']))})")
    return (
        with_positional_names(wide_df)
        .selectExpr("c0 AS ts", f"CAST(array({casts}) AS array<double>) AS cells")
        .withColumn("cells", F.when(F.array_max(cells).isNotNull(), cells))
        .select("ts", F.posexplode_outer(cells).alias("place", "value"))
        .filter(F.col("value").isNotNull() | position.isNull())
        .select(
            "ts",
            label_array[F.coalesce(position, F.lit(len(labels)))].alias(label_col),
            "value",
        )
    )


def align_wide_schema(wide_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select `ts` and cast exactly the columns in `types`, sorted by name; null if missing."""
    target_dtypes = [("ts", "timestamp"), *sorted(types.items())]
    if wide_df.dtypes == target_dtypes:
        return wide_df
    aliases = {name: f"c{i}" for i, name in enumerate(wide_df.columns)}
    casts = [
        f"CAST({aliases.get(name, 'NULL')} AS {data_type})"
        for name, data_type in target_dtypes
    ]
    return with_positional_names(wide_df).selectExpr(*casts).toDF(*dict(target_dtypes))


def get_value_column_types(wide_df: DataFrame) -> dict[str, str]:
    """Return the data type of each column other than `ts`."""
    return {name: data_type for name, data_type in wide_df.dtypes if name != "ts"}


def merge_wide(
    target: DataFrame,
    staged: DataFrame,
    overwrite: bool = True,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Upsert `staged` into `target` on `ts`, matching columns by name and keeping those of both.

    On a matching `ts`, every staged value replaces the target value, even if it is null. If
    `overwrite` is false, matched rows are left unchanged. A caller that can compute the staged
    `ts` values more cheaply may pass them as `buckets`.

    Full rows are only filtered by anti joins. Only the columns missing from `staged` are joined in.
    """
    target_types = get_value_column_types(target)
    staged_types = get_value_column_types(staged)
    if overwrite:
        target_only_cols = [
            quote_identifier(name) for name in target_types if name not in staged_types
        ]
        staged_keys = staged.select("ts") if buckets is None else buckets
        if target_only_cols:
            staged = staged.join(target.select("ts", *target_only_cols), "ts", "left")
        target = target.join(staged_keys, "ts", "left_anti")
    else:
        staged = staged.join(target.select("ts"), "ts", "left_anti")
    return align_wide_schema(target, staged_types | target_types).union(
        align_wide_schema(staged, staged_types | target_types)
    )
