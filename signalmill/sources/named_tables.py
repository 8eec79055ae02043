"""Named tables and views for dashboards and ad-hoc SQL."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from signalmill.functions.columns import quote_identifier, sql_text


def create_database(spark: SparkSession, location: str) -> str:
    """Create a uniquely named database with managed tables at `location` and return its name."""
    name = f"signalmill_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {sql_text(location)}")
    return name


def parquet_table_identifier(path: str) -> str:
    """Return the SQL identifier for a Parquet directory. Every query lists its files again."""
    return f"parquet.{quote_identifier(path)}"


def save_time_sorted_table(df: DataFrame, name: str) -> DataFrame:
    """Save `df` as a named table, globally sorted by timestamp, and return the table."""
    df.orderBy("ts").write.saveAsTable(name, format="parquet", mode="overwrite")
    return df.sparkSession.table(name)


def define_view(
    spark: SparkSession, name: str, query: str, temporary: bool = True
) -> DataFrame:
    """Create or replace a view. It is stored as SQL text, so it reflects rows appended later."""
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {name} AS {query}"
    )
    return spark.table(name)


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, **parameters: object
) -> DataFrame:
    """Register `tables` as temporary views and run `sql` with named (`:name`) parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=parameters or None)
