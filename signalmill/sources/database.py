"""JDBC export of the long table to a relational database."""

import logging
from collections.abc import Mapping
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from signalmill import filesystem
from signalmill.model import FLUSH_ROWS, READING_COLUMNS, TEXT_LIMITS
from signalmill.session import is_local_mode

URL_SETTING = "spark.signalmill.jdbc.url"
MAX_CONNECTIONS = 8
MAX_ATTEMPTS = 3

log = logging.getLogger(__name__)


def get_jdbc_url(spark: SparkSession, derby_dir: str) -> str:
    """Return the configured JDBC URL, falling back to embedded Derby in local mode."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    path = urlparse(derby_dir).path
    filesystem.ensure_directory(spark, derby_dir)
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return f"jdbc:derby:{path}/data;create=true"


class DatabaseTable:
    """A database table of readings. `properties` holds JDBC options such as the user."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.name = name
        self.connections = connections
        self._url = url
        self._properties = dict(properties or {})

    def export(self, readings: DataFrame, batch_rows: int = FLUSH_ROWS) -> None:
        """Create the table if needed and insert readings whose id is not already present.

        Each task commits independently. If an executor is lost just after a commit, the retried
        task violates the unique index instead of writing duplicates, and the next attempt
        inserts the remaining rows.
        """
        readings = readings.select(READING_COLUMNS)
        is_new_table = self._create(readings)
        for attempt in range(1, MAX_ATTEMPTS + 1):
            missing_df = readings
            if attempt > 1 or not is_new_table:
                missing_df = readings.join(self.read(readings), "id", "left_anti")
            writer = self._writer(missing_df.repartitionByRange(self.connections, "id"))
            try:
                writer.option("batchsize", batch_rows).save(mode="append")
                return
            except Py4JJavaError:
                if attempt == MAX_ATTEMPTS:
                    raise
                log.warning(
                    "export to %s failed; trying the missing rows again", self.name
                )

    def read(self, like: DataFrame) -> DataFrame:
        """Read all rows in parallel, using the id range of `like` as the partition bounds."""
        min_id, max_id = like.agg(F.min("id"), F.max("id")).first()
        reader = self._reader()
        if min_id is not None:
            partition_options = {
                "lowerBound": min_id,
                "upperBound": max_id,
                "numPartitions": self.connections,
            }
            reader = reader.options(partitionColumn="id", **partition_options)
        return reader.load()

    def _create(self, readings: DataFrame) -> bool:
        column_types = ", ".join(
            f"{name} VARCHAR({limit})" for name, limit in TEXT_LIMITS.items()
        )
        try:
            self._writer(readings.limit(0)).option(
                "createTableColumnTypes", column_types
            ).save()
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return False
        self._execute(
            f'CREATE UNIQUE INDEX {self.name.split(".")[-1]}_id ON {self.name} ("id")'
        )
        return True

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").option("fetchsize", FLUSH_ROWS)
        return reader.options(url=self._url, dbtable=self.name, **self._properties)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc")
        return writer.options(url=self._url, dbtable=self.name, **self._properties)
