"""Migrate a plant from a legacy system: its configuration, message feed and remaining backups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.jobs.backups import open_ledger, replay_backup_files
from signalmill.model import NameMapping
from signalmill.operators.scaling import resolve_rules
from signalmill.operators.settings import explain_nodes
from signalmill.sources import inputs, plant_lists
from signalmill.sources.long_table import LongTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.spool import Spool
from signalmill.streaming.load import start_load
from signalmill.streaming.metrics import start_metrics
from signalmill.streaming.monitors import start_message_monitor


def import_plant_lists(
    spark: SparkSession,
    *,
    config: str,
    rules: str,
    output: str,
    config_path: Sequence[str] = (),
    rules_path: Sequence[str] = (),
    field_names: NameMapping = None,
) -> DataFrame:
    """Convert nested controller and rule files into the tables that the services read.

    `config_path` and `rules_path` are the key paths to each list. Writes `controllers` and `rules`
    under `output`, and returns the outcome and matching rule for every listed node.
    """
    config_table = f"{output}/controllers"
    rules_table = f"{output}/rules"
    controllers = plant_lists.read_controllers(spark, config, config_path, field_names)
    controllers.write.parquet(config_table)
    plant_lists.read_rules_or_empty(
        spark, rules, rules_path, field_names
    ).write.parquet(rules_table)

    nodes = explain_nodes(spark.read.parquet(config_table))
    resolved_rules = resolve_rules(spark.read.parquet(rules_table))
    return nodes.join(resolved_rules, "browse_name", "left").select(
        F.col("entry_no").cast("int").alias("entry_pos"),
        (F.col("place") + 1).alias("node_pos"),
        *nodes.drop("entry_no", "place").columns,
        F.col("rule_order").cast("int").alias("rule_pos"),
        "rule_type",
        "factor",
    )


def take_over_feed(
    spark: SparkSession,
    *,
    source: str,
    backups: str,
    table: str,
    points_table: str,
    lines: str,
    monitor: str,
    quarantine: str,
    spool: str,
    ledger: str,
    checkpoint: str,
    wire_keys: NameMapping = None,
) -> None:
    """Run the load, metrics and monitor streams on a feed of scaled messages, then replay backups.

    For each reading key, existing rows take precedence over the feed, and the feed over backups.
    Reruns process only new data. The live `load`, `metrics` and `monitor` services can resume from
    the checkpoints with those names under `checkpoint`.
    """
    feed_options = {"source": source, "wire_keys": wire_keys, "once": True}
    load_sinks = {"table": table, "quarantine": quarantine, "spool": spool}
    metrics_sinks = {"points_table": points_table, "lines": lines}
    queries = [
        start_load(
            spark, checkpoint=f"{checkpoint}/load", **load_sinks, **feed_options
        ),
        start_metrics(
            spark, checkpoint=f"{checkpoint}/metrics", **metrics_sinks, **feed_options
        ),
        start_message_monitor(
            spark, checkpoint=f"{checkpoint}/monitor", output=monitor, **feed_options
        ),
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

    long_table = LongTable(spark, table)
    quarantine_table = Quarantine(spark, quarantine)
    Spool(spark, spool, wire_keys).replay(long_table, quarantine_table)
    backup_files = inputs.read_backup_files(spark, backups)
    replay_backup_files(
        backup_files,
        long_table,
        open_ledger(spark, ledger),
        quarantine_table,
        wire_keys,
    )
