"""Resolve each signal's effective settings from the manually maintained controller config."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.model import SIGNAL_KEY
from signalmill.operators.ordered import first_per_key

# Default values for unset settings.
DEFAULTS = {
    "site": "Unknown",
    "namespace_index": 2,
    "update_interval_ms": 1000,
    "variation_threshold": 0.05,
    "is_run_status": False,
    "tier": "1M",
    "publish_all": False,
}
MESSAGE_SETTINGS = ["site", "browse_name", "data_type", "is_run_status", "tier"]


def _explode_nodes(config: DataFrame) -> DataFrame:
    return (
        config.select("*", F.posexplode("nodes").alias("place", "node"))
        .select("entry_no", "place", "controller", "site", "node.*")
        .withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in DEFAULTS.items()}
        )
    )


def _has_required_names() -> Column:
    return (
        F.isnotnull("controller")
        & F.isnotnull("route_name")
        & F.isnotnull("browse_name")
    )


def explain_nodes(config: DataFrame) -> DataFrame:
    """Return every configured node with defaults applied, its zero-based `place` and its `state`.

    The state is `incomplete` if a required name is missing, `active` if the node supplies its
    signal's settings, and `shadowed` if an earlier node does.
    """
    window = Window.partitionBy(*SIGNAL_KEY, _has_required_names()).orderBy(
        "entry_no", "place"
    )
    rank = F.row_number().over(window)
    state = (
        F.when(~_has_required_names(), "incomplete")
        .when(rank == 1, "active")
        .otherwise("shadowed")
    )
    return _explode_nodes(config).withColumn("state", state)


def resolve_settings(config: DataFrame) -> DataFrame:
    """Return one row per signal from its first node with all required names, applying defaults."""
    return first_per_key(
        _explode_nodes(config).filter(_has_required_names()),
        SIGNAL_KEY,
        ["entry_no", "place"],
    ).select(
        *SIGNAL_KEY,
        "site",
        "browse_name",
        F.format_string("ns=%d;s=%s", "namespace_index", "route_name").alias("node_id"),
        "update_interval_ms",
        "variation_threshold",
        "is_run_status",
        F.when(F.col("is_run_status"), "Boolean").otherwise("Float").alias("data_type"),
        "tier",
        "publish_all",
    )


def filter_configured_samples(samples: DataFrame, settings: DataFrame) -> DataFrame:
    """Keep only the samples whose signal appears in `settings`."""
    return samples.join(settings, SIGNAL_KEY, "left_semi")


def to_messages(samples: DataFrame, settings: DataFrame) -> DataFrame:
    """Convert samples to typed, unprocessed messages. A run status of 0 or 1 becomes a boolean."""
    value = F.col("value")
    kind = (
        F.when(value.isNull(), "null")
        .when(F.col("is_run_status") & ((value == 0) | (value == 1)), "boolean")
        .otherwise("number")
    )
    return samples.join(
        settings.select(*SIGNAL_KEY, *MESSAGE_SETTINGS), SIGNAL_KEY
    ).select(
        "seq",
        *SIGNAL_KEY,
        *MESSAGE_SETTINGS,
        "ts",
        kind.alias("value_kind"),
        value.alias("value_number"),
        F.lit(None).cast("string").alias("value_text"),
        F.lit(False).alias("processed"),
    )
