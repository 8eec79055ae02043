"""Each query streams an archive into a live table and returns the table's final state."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.plans import data
from signalmill.sources.wide_table import WideTable
from signalmill.streaming import closed_means, monitors, sessions, trends, wide
from signalmill.streaming.running import replay, replay_in_stages
from signalmill.workspace import new_scratch_path


def buffer_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last scaled message per browse name, with counts and an invalid-value flag."""
    output_path = new_scratch_path(spark, "last_messages")
    log_path = data.table_path(data_dir, "broker_messages")
    replay(spark, monitors.start_message_monitor, log_path, output=output_path)
    return monitors.open_last_messages(spark, output_path).read()


def stream_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series by event time."""
    output_path = new_scratch_path(spark, "current_values")
    replay(
        spark,
        monitors.start_current_values,
        data.table_path(data_dir, "readings"),
        output=output_path,
    )
    return monitors.open_current_values(spark, output_path).read()


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's mean and range over five-minute windows that slide every minute."""
    output_path = new_scratch_path(spark, "trends")
    replay(
        spark,
        trends.start_trends,
        data.table_path(data_dir, "readings"),
        output=output_path,
    )
    return trends.read_trends(spark, output_path)


def stream_controller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection sessions of each controller."""
    output_path = new_scratch_path(spark, "sessions")
    replay(
        spark,
        sessions.start_sessions,
        data.table_path(data_dir, "readings"),
        output=output_path,
    )
    return sessions.read_sessions(spark, output_path)


def stream_pivot_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot scaled messages up to five minutes late into per-second means of the panel signals."""
    folder = new_scratch_path(spark, "live_pivot")
    replay(
        spark,
        wide.start_live_pivot,
        data.table_path(data_dir, "broker_messages"),
        codes=data.PANEL_CODES,
        output=f"{folder}/wide",
        quarantine=f"{folder}/quarantine",
    )
    return WideTable(spark, f"{folder}/wide").read()


def stream_messages_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-minute wide table incrementally from the raw topic and return its cells."""
    folder = new_scratch_path(spark, "raw_to_wide")
    replay_in_stages(
        spark,
        wide.start_raw_to_wide,
        data.table_path(data_dir, "broker_messages"),
        "seq",
        rules=data.table_path(data_dir, "transform_rules"),
        table=f"{folder}/readings",
        catalog=f"{folder}/catalog",
        output=f"{folder}/wide",
        quarantine=f"{folder}/quarantine",
    )
    return WideTable(spark, f"{folder}/wide").cells()


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-second means finalized by a five-minute watermark, plus the late readings."""
    output_path = new_scratch_path(spark, "closed_means")
    late_path = new_scratch_path(spark, "late_readings")
    readings_path = data.table_path(data_dir, "readings")
    replay_in_stages(
        spark,
        closed_means.start_closed_means,
        readings_path,
        "id",
        output=output_path,
        late=late_path,
    )
    means_df = (
        closed_means.open_means(spark, output_path)
        .read()
        .selectExpr("'mean' AS kind", "*")
    )
    late_df = closed_means.open_late_readings(spark, late_path).read()
    return means_df.union(
        late_df.selectExpr("'late'", "id", "code", "ts", "double(value)", "1L")
    )
