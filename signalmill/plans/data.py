"""Helpers for locating and loading the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators.settings import resolve_settings
from signalmill.sources import inputs
from signalmill.sources.long_table import LongTable

# Codes of the signals on the standard plant panel.
PANEL_CODES = (
    "mill_03_TEMPER",
    "mill_03_VIBR",
    "press_01_FLOW",
    "press_01_P_MAIN",
    "press_01_RUN",
    "pump_02_P_MAIN",
    "pump_02_POWER",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_readings(spark, table_path(data_dir, "readings"))


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_samples(spark, table_path(data_dir, "poll_samples"))


def load_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return inputs.read_messages(spark, table_path(data_dir, "broker_messages"), *topics)


def load_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_backup_files(spark, table_path(data_dir, "spool_files"))


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_settings(table(spark, data_dir, "controller_config"))


def copy_long_table(spark: SparkSession, data_dir: str, path: str) -> LongTable:
    """Create a writable long table at `path`, seeded with the readings in `data_dir`."""
    long_table = LongTable(spark, path)
    long_table.import_readings(load_readings(spark, data_dir))
    return long_table
