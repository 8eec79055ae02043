"""File operations for tables on any Hadoop-compatible file system.

Publishing relies on an atomic rename, as Spark's own streaming checkpoints do.
"""

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` partitions directly under `folder`, if it exists."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """List the integer partition values of `column` directly under `folder`, in ascending order."""
    return sorted(int(value) for value in list_partition_values(spark, folder, column))


def staging_path(folder: str) -> str:
    """Return a unique staging path in a table directory. Its underscore hides it from readers."""
    return f"{folder}/_staging/{uuid.uuid4().hex}"


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new `staging_path` and delete any unpublished output on exit."""
    staged = staging_path(folder)
    try:
        yield staged
    finally:
        with suppress(Py4JError, ConnectionError):
            fs, hadoop_path = resolve_path(spark, staged)
            fs.delete(hadoop_path, True)


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set increasing mtimes on newly written files, since streams read the oldest file first."""
    fs, root_path = resolve_path(spark, folder)
    paths_by_name, pending_dirs = {}, [root_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            path = status.getPath()
            if status.isDirectory():
                pending_dirs.append(path)
            else:
                paths_by_name.setdefault(path.getName(), []).append(path)
    start_ms = time.time_ns() // 1_000_000 - len(paths_by_name)
    for mtime_ms, name in enumerate(
        sorted(paths_by_name, key=lambda n: (len(n), n)), start_ms
    ):
        for file_path in paths_by_name[name]:
            fs.setTimes(file_path, mtime_ms, -1)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a staged file or directory to `target`, failing if it already exists."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    ensure_directory(spark, posixpath.dirname(target))
    if not fs.rename(resolve_path(spark, staged)[1], target_path):
        raise OSError(f"could not publish {staged} as {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
