"""Spark session setup and tuning for these jobs. The jobs also run on any other session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Telemetry compresses so well that even a 1 MB partition is too much work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Otherwise a cached micro-batch keeps every shuffle partition and produces many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Batches are only cached for seconds, and compressing one takes longer than computing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM does not JIT-compile generated methods above this size, which wide tables can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch needs more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_ROWS_SETTING = "spark.signalmill.taskRows"
TASK_ROWS = 500_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate compressed size of a telemetry row in a shuffle. A sort needs ten times as much.
_SHUFFLED_ROW_BYTES = 16


def build_session(
    app_name: str = "signalmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings for actions run inside the context."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task when sorting a large batch."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def get_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for `n_rows` based on `get_rows_per_task`, at least one per core."""
    return max(
        math.ceil(n_rows / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def tune_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales the shuffle partition count with `n_rows`.

    Spark sizes tasks by compressed bytes, so one task could otherwise sort millions of readings.
    """
    rows_per_task = get_rows_per_task(spark)
    if n_rows <= rows_per_task:
        return nullcontext()
    n_partitions = max(
        get_num_tasks(spark, n_rows), int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )
    overrides = {
        _SHUFFLE_PARTITIONS: n_partitions,
        _ADVISORY_PARTITION_SIZE: rows_per_task * _SHUFFLED_ROW_BYTES,
    }
    return changed_settings(spark, overrides)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
