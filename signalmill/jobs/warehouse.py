"""Export the long table as a star schema: a series dimension and an hourly fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.aggregates import latest_struct
from signalmill.functions.time import bucket
from signalmill.functions.values import is_valid
from signalmill.model import HOUR, SERIES_KEY, VALUE_TYPE
from signalmill.sources.tables import DailyTable, LiveTable, conform_to_schema
from signalmill.workspace import cached

DIMENSION_SCHEMA = (
    "series_id bigint, controller string, site string, namespace_index int, route_name string, "
    "browse_name string, code string"
)
FACT_SCHEMA = (
    "series_id bigint, hour_start timestamp, n_readings bigint, n_valid bigint, "
    f"value_sum decimal(25,6), min_value {VALUE_TYPE}, max_value {VALUE_TYPE}"
)


class Warehouse:
    """Dimension and fact tables. `series_id` is a hash of the series key, stable across exports."""

    def __init__(self, spark: SparkSession, path: str):
        self.series = LiveTable(spark, f"{path}/series", DIMENSION_SCHEMA)
        self.hours = DailyTable(spark, f"{path}/hours", FACT_SCHEMA, ts="hour_start")

    def export(self, readings: DataFrame) -> None:
        """Write both tables from one scan of `readings`, replacing an earlier export."""
        valid_value = F.when(is_valid(), F.col("value"))
        hourly_stats = (
            readings.groupBy(
                *SERIES_KEY,
                "browse_name",
                "code",
                bucket("ts", HOUR).alias("hour_start"),
            )
            .agg(
                F.max("ts").alias("ts"),
                F.count("*").alias("n_readings"),
                F.count(valid_value).alias("n_valid"),
                F.sum(valid_value).alias("value_sum"),
                F.min(valid_value).alias("min_value"),
                F.max(valid_value).alias("max_value"),
            )
            .withColumn("series_id", F.xxhash64(*SERIES_KEY))
        )
        with cached(hourly_stats):
            dimension = (
                hourly_stats.groupBy("series_id", *SERIES_KEY)
                .agg(
                    latest_struct(["browse_name", "code"], order=["ts"]).alias("latest")
                )
                .select("series_id", *SERIES_KEY, "latest.browse_name", "latest.code")
            )
            if not dimension.groupBy("series_id").count().filter("count > 1").isEmpty():
                raise ValueError("two series hash to the same series_id")
            facts = hourly_stats.groupBy("series_id", "hour_start").agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_readings", "n_valid", "value_sum")
                ),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
            self.series.replace(dimension)
            self.hours.replace_days(conform_to_schema(facts, FACT_SCHEMA))

    def read(self) -> DataFrame:
        """Return the hourly facts joined to the series dimension."""
        return self.series.read().join(self.hours.read(), "series_id")
