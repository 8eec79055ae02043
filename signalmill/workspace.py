"""Working folders under the cluster's shared `spark.checkpoint.dir`.

What is written there survives the loss of any executor.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from signalmill import filesystem
from signalmill.session import is_local_mode

_process_exit_stack = ExitStack()
atexit.register(_process_exit_stack.close)
_current_scope = ContextVar("scratch_scope", default=_process_exit_stack)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/signalmill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, outlasts_failure: bool = False
) -> Iterator[str]:
    """Yield a unique scratch folder path and delete the folder on exit.

    With `outlasts_failure`, the folder is kept if the block raises.
    """
    folder = new_scratch_path(spark, "scratch")
    fs, hadoop_path = filesystem.resolve_path(spark, folder)
    skip_cleanup = outlasts_failure
    try:
        yield folder
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            with suppress(Py4JError, ConnectionError):
                fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Required in long-running services."""
    with ExitStack() as stack:
        stack.callback(_current_scope.reset, _current_scope.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table that lasts until its `scratch_scope` or the process exits.

    This truncates the lineage and gives the planner the actual size of the result. A later join
    broadcasts it only if that size is within `spark.sql.autoBroadcastJoinThreshold`.
    """
    folder = _current_scope.get().enter_context(scratch_folder(rows.sparkSession))
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions until exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
