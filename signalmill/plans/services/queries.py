"""Each query runs a service over the full archive and returns the service's output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.analytics.dashboards import resolve_now_micros
from signalmill.functions.time import from_micros
from signalmill.jobs import backups
from signalmill.jobs.reprocess import reprocess
from signalmill.model import MESSAGE_FIELDS, RAW_TOPIC, READING_KEY, SCALED_TOPIC
from signalmill.operators import messages as wire
from signalmill.operators.points import POINT_COLUMNS
from signalmill.plans import data
from signalmill.sources import inputs
from signalmill.sources.long_table import LongTable, filter_after_id
from signalmill.sources.message_log import open_message_log
from signalmill.sources.named_tables import create_database
from signalmill.sources.points_table import PointsTable
from signalmill.sources.quarantine import Quarantine
from signalmill.sources.spool import Spool
from signalmill.streaming.extract import start_extract
from signalmill.streaming.ingest import start_ingest
from signalmill.streaming.load import Loader, start_load
from signalmill.streaming.metrics import start_metrics
from signalmill.streaming.running import replay, replay_in_order
from signalmill.streaming.transform import start_transform
from signalmill.workspace import new_scratch_path

_ATTRIBUTE_COLUMNS = [
    "browse_name",
    "code",
    "value",
    "data_type",
    "is_run_status",
    "tier",
]
STORED_FIELDS = [*READING_KEY, *_ATTRIBUTE_COLUMNS]


def extract_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the publish policy to the stream of polled samples and return the raw messages."""
    output_path = new_scratch_path(spark, "raw_messages")
    samples_path, config_path = data.table_paths(
        data_dir, "poll_samples", "controller_config"
    )
    replay_in_order(
        spark,
        start_extract,
        samples_path,
        "seq",
        config=config_path,
        output=output_path,
    )
    published_df = wire.decode(open_message_log(spark, output_path).read())
    return published_df.withColumnRenamed("value_number", "value").select(
        "seq", *MESSAGE_FIELDS
    )


def transform_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scaling rules to the raw topic and return the scaled messages."""
    output_path = new_scratch_path(spark, "scaled_messages")
    log_path, rules_path = data.table_paths(
        data_dir, "broker_messages", "transform_rules"
    )
    replay(
        spark,
        start_transform,
        log_path,
        rules=rules_path,
        output=output_path,
        keep_order=False,
    )
    scaled_df = inputs.read_messages(spark, output_path, SCALED_TOPIC)
    return wire.decode(scaled_df).select("seq", *wire.DECODED_COLUMNS)


def load_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scaled topic into the long table and return the inserted readings."""
    folder = new_scratch_path(spark, "load")
    log_path = data.table_path(data_dir, "broker_messages")
    table = data.copy_long_table(spark, data_dir, f"{folder}/table")
    last_id = table.last_id()
    with _loader_context(table, folder) as sink_paths:
        replay_in_order(spark, start_load, log_path, "seq", **sink_paths)
    return filter_after_id(table.read(), last_id).select("seq", "id", *STORED_FIELDS)


def services_in_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the extract, transform and load streams through topics and return the long table."""
    folder = new_scratch_path(spark, "series")
    raw_path = f"{folder}/raw"
    scaled_path = f"{folder}/scaled"
    table = LongTable(spark, f"{folder}/table")
    samples_path, config_path = data.table_paths(
        data_dir, "poll_samples", "controller_config"
    )
    rules_path = data.table_path(data_dir, "transform_rules")
    replay_in_order(
        spark, start_extract, samples_path, "seq", config=config_path, output=raw_path
    )
    replay(spark, start_transform, raw_path, rules=rules_path, output=scaled_path)
    with _loader_context(table, folder) as sink_paths:
        replay(spark, start_load, scaled_path, **sink_paths)
    return table.read().select("seq", "id", *STORED_FIELDS)


@contextmanager
def _loader_context(table: LongTable, folder: str) -> Iterator[dict[str, str]]:
    quarantine_path = f"{folder}/quarantine"
    spool_path = f"{folder}/spool"
    yield {"table": table.path, "quarantine": quarantine_path, "spool": spool_path}
    # If the last batch was spooled, no later successful write triggers its replay, so do it here.
    Spool(table.spark, spool_path).replay(
        table, Quarantine(table.spark, quarantine_path)
    )


def load_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a long table outage, replay the spool, and return each flush batch's outcome."""
    folder = new_scratch_path(spark, "outage")
    table = data.copy_long_table(spark, data_dir, f"{folder}/table")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    spool_path = f"{folder}/spool"
    # Flush the whole backlog at once so that no interval is split across two flushes.
    read_only_table = LongTable(spark, table.path, read_only=True)
    loader = Loader(read_only_table, quarantine, Spool(spark, spool_path))
    loader.flush(data.load_messages(spark, data_dir, SCALED_TOPIC), batch=0)

    reopened_spool = Spool(spark, spool_path)
    reopened_spool.replay(table, quarantine)
    return reopened_spool.retired.read()


def spool_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backup files into the long table and return the inserted readings."""
    folder = new_scratch_path(spark, "backups")
    table = data.copy_long_table(spark, data_dir, f"{folder}/readings")
    last_id = table.last_id()
    backups.replay_backup_files(
        data.load_backup_files(spark, data_dir),
        table,
        backups.open_ledger(spark, f"{folder}/ledger"),
        Quarantine(spark, f"{folder}/quarantine"),
    )
    return filter_after_id(table.read(), last_id).select(
        F.col("origin").alias("file_name"),
        F.col("seq").cast("int").alias("record_no"),
        *STORED_FIELDS,
    )


def backup_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why a replay would skip or keep each backup file, so it can be repaired first."""
    return backups.check_backup_files(data.load_backup_files(spark, data_dir))


def raw_reprocess_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the raw topic with the current scaling rules and return the long table changes."""
    folder = new_scratch_path(spark, "reprocess")
    return reprocess(
        data.load_messages(spark, data_dir, RAW_TOPIC),
        data.table(spark, data_dir, "transform_rules"),
        data.copy_long_table(spark, data_dir, f"{folder}/readings"),
        Quarantine(spark, f"{folder}/quarantine"),
    )


def metrics_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the scaled topic to metric points."""
    folder = new_scratch_path(spark, "metrics")
    points_table = f"{create_database(spark, folder)}.points"
    outputs = {"points_table": points_table, "lines": f"{folder}/lines"}
    replay(
        spark, start_metrics, data.table_path(data_dir, "broker_messages"), **outputs
    )
    return PointsTable(spark, points_table).read()


def metrics_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table after expiring points more than 30 days older than its latest one."""
    points_df = data.table(spark, data_dir, "metric_points")
    table = PointsTable(
        spark, f"{create_database(spark, new_scratch_path(spark, 'points'))}.points"
    )
    table.append(points_df, batch=0)
    table.expire(now=from_micros(resolve_now_micros(points_df)))
    return table.read().select(POINT_COLUMNS)


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest pipeline on the stream of polled samples and return the long table."""
    folder = new_scratch_path(spark, "ingest")
    table = LongTable(spark, f"{folder}/readings")
    replay_in_order(
        spark,
        start_ingest,
        data.table_path(data_dir, "poll_samples"),
        "seq",
        config=data.table_path(data_dir, "controller_config"),
        rules=data.table_path(data_dir, "transform_rules"),
        table=table.path,
        points_table=f"{create_database(spark, folder)}.points",
        quarantine=f"{folder}/quarantine",
    )
    return table.read().select("seq", *STORED_FIELDS)
