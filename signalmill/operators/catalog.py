"""The signal catalog: one row per code, with the signal metadata for a wide table column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.aggregates import latest_struct, time_ordering_key
from signalmill.model import RESOLUTIONS

SOURCE_ATTRIBUTES = [
    "browse_name",
    "controller",
    "site",
    "is_run_status",
    "data_type",
    "tier",
]
ATTRIBUTES = [*SOURCE_ATTRIBUTES, "frequency"]
# Extra columns stored with each catalog row so that later readings can be merged incrementally.
HISTORY_SCHEMA = (
    "as_of struct<ts: timestamp, id: bigint>, variants array<struct<browse_name: string, "
    "controller: string, site: string, is_run_status: boolean, data_type: string, tier: string>>"
)


def discover_signals(readings: DataFrame) -> DataFrame:
    """Return one row per code with the attributes of its latest reading.

    `as_of` holds that reading's `ts` and `id`. `variants` lists the code's distinct attribute sets.
    """
    as_of = F.struct(
        F.max("ts").alias("ts"), F.max_by("id", time_ordering_key("id")).alias("id")
    )
    variants = F.collect_list(F.struct(*SOURCE_ATTRIBUTES)).alias("variants")
    return (
        readings.groupBy("code", *SOURCE_ATTRIBUTES)
        .agg(as_of.alias("as_of"))
        .groupBy("code")
        .agg(
            latest_struct(SOURCE_ATTRIBUTES, order=["as_of"]).alias("latest"), variants
        )
        .select("code", "latest.*", "variants")
        .withColumn(
            "frequency", F.when(F.col("tier").isin(*RESOLUTIONS), F.col("tier"))
        )
    )


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert discovered signals by code and report each row's `outcome`. Nothing is deleted.

    `updates` only needs to cover the new readings: variants accumulate, and a row from a newer
    reading is retained, so late-arriving readings cannot overwrite it with stale attributes.
    """
    entry = F.struct(F.struct(*ATTRIBUTES).alias("attributes"), "as_of")
    old, new = F.col("old"), F.col("new")
    keep_old = new.isNull() | (old["as_of"] > new["as_of"])
    old_variants, new_variants = (
        F.coalesce(name, F.array()) for name in ("known_variants", "variants")
    )
    variants = F.array_union(old_variants, new_variants)
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(F.size(variants) == 0, "retained")
        .when(keep_old | (old["attributes"] == new["attributes"]), "unchanged")
        .otherwise("updated")
    )
    return (
        catalog.select(
            "code", entry.alias("old"), F.col("variants").alias("known_variants")
        )
        .join(updates.select("code", entry.alias("new"), "variants"), "code", "full")
        .withColumn("merged", F.when(keep_old, old).otherwise(new))
        .select(
            "code",
            "merged.attributes.*",
            "merged.as_of",
            outcome.alias("outcome"),
            F.size(variants).cast("bigint").alias("n_variants"),
            variants.alias("variants"),
        )
    )
