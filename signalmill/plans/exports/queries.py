"""Export queries. Each export writes its output, then reads it back and returns it."""

from pyspark.sql import DataFrame, SparkSession
from signalmill.jobs.warehouse import Warehouse
from signalmill.operators import points
from signalmill.plans import data
from signalmill.sources import database
from signalmill.sources.named_tables import run_sql
from signalmill.streaming.metrics import open_line_files
from signalmill.workspace import new_scratch_path

SQL_TABLES = ("readings", "signal_catalog", "wide_1s")

SIGNAL_OVERVIEW_SQL = """
WITH stored AS (
    SELECT code, count(*) AS n_readings, min(ts) AS first_ts, max(struct(ts, id, value)) AS newest
    FROM readings
    GROUP BY code
)
SELECT
    code,
    signal_catalog.code IS NOT NULL AS in_catalog,
    signal_catalog.tier AS catalog_tier,
    lower(code) <> 'ts' AND array_contains(:wide_columns, lower(code)) AS in_wide,
    zeroifnull(n_readings) AS n_readings,
    first_ts,
    newest.ts AS last_ts,
    newest.value AS last_value
FROM signal_catalog FULL JOIN stored USING (code)
"""


def line_protocol_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metric points to line-protocol files and read them back."""
    line_files = open_line_files(spark, new_scratch_path(spark, "lines"))
    line_files.write(
        points.to_line_protocol(data.table(spark, data_dir, "metric_points"))
    )
    return points.with_line_timestamp(line_files.read())


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings to the warehouse and return the hourly facts with their series."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.export(data.load_readings(spark, data_dir))
    return warehouse.read()


def sql_signal_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL on named tables to list where each signal code is stored and its latest value."""
    tables = {name: data.table(spark, data_dir, name) for name in SQL_TABLES}
    return run_sql(
        spark, tables, SIGNAL_OVERVIEW_SQL, wide_columns=tables["wide_1s"].columns
    )
