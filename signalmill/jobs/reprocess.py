"""Reprocess archived raw messages after a scaling rule is added or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.model import READING_KEY
from signalmill.operators import loading
from signalmill.operators.ordered import first_per_key
from signalmill.sources.long_table import PARTITION_COLUMNS, LongTable
from signalmill.sources.quarantine import Quarantine
from signalmill.workspace import cached, materialize


def reprocess(
    raw: DataFrame, rules: DataFrame, table: LongTable, quarantine: Quarantine
) -> DataFrame:
    """Rescale `raw` and upsert it by reading key, updating only the value of existing readings.

    Returns one row per merged message, with `old_value` and its `outcome`.
    """
    validated = loading.scale_and_validate_raw(raw, rules).withColumnRenamed(
        "topic", "origin"
    )
    with cached(loading.select_output_columns(validated)) as df:
        quarantine.add_new("reprocess", loading.filter_rejected(df))
        valid_readings = loading.filter_valid(df).select(
            "origin", "seq", *loading.ROW_COLUMNS
        )
        existing_readings = table.read_near(valid_readings).select(
            *READING_KEY,
            "id",
            *PARTITION_COLUMNS,
            F.col("code").alias("old_code"),
            F.col("value").alias("old_value"),
        )
        outcome = (
            F.when(F.col("id").isNull(), "inserted")
            .when(F.col("value") != F.col("old_value"), "updated")
            .otherwise("unchanged")
        )
        # Materialize the comparison before modifying the table it reads from.
        merged = materialize(
            first_per_key(valid_readings, READING_KEY, ["seq"])
            .join(existing_readings, READING_KEY, "left")
            .withColumn("outcome", outcome)
        )
    table.replace_values(merged.filter("outcome = 'updated'"))
    table.append_new(merged.filter("outcome = 'inserted'"))
    code = F.coalesce("old_code", "code").alias("code")
    return merged.select("seq", *READING_KEY, code, "value", "old_value", "outcome")
