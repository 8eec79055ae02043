"""Build metric points, a lightweight projection of the scaled messages used for charting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions import line_protocol, strict_json
from signalmill.functions.columns import is_finite
from signalmill.model import NameMapping
from signalmill.operators import messages as wire

MEASUREMENT = "telemetry"
NUMBER_FIELDS = ["namespace_index", "value"]
STRING_FIELDS = ["route_name", "browse_name", "data_type"]
POINT_COLUMNS = ["ts", *NUMBER_FIELDS, *STRING_FIELDS]


def _finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def messages_to_points(messages: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Convert each typed message with a timestamp to a point. Values are finite numbers or null.

    A point does not identify its source unless `tags` includes fields such as the controller.
    """
    numeric_value = F.when(F.col("value_kind") == "number", F.col("value_number"))
    return messages.filter(F.col("ts").isNotNull()).select(
        "seq",
        "ts",
        _finite_or_null(F.col("namespace_index").cast("double")).alias(
            "namespace_index"
        ),
        _finite_or_null(numeric_value).alias("value"),
        *STRING_FIELDS,
        *tags,
    )


def payloads_to_points(
    messages: DataFrame, tags: Sequence[str] = (), wire_keys: NameMapping = None
) -> DataFrame:
    """Decode JSON payloads and apply `messages_to_points`, accepting any numeric namespace."""
    namespace_index = strict_json.cast_variant(F.col("body.namespace_index"), "double")
    decoded = wire.decode(messages, ["ts", "value", *STRING_FIELDS, *tags], wire_keys)
    return messages_to_points(
        decoded.withColumn("namespace_index", namespace_index), tags
    )


def to_line_protocol(
    points: DataFrame, measurement: str = MEASUREMENT, tags: Sequence[str] = ()
) -> DataFrame:
    """Format each point as a line-protocol `line`, skipping points with no fields to write."""
    line = line_protocol.format_point(measurement, STRING_FIELDS, NUMBER_FIELDS, tags)
    has_fields = line_protocol.has_fields(STRING_FIELDS, NUMBER_FIELDS)
    return points.filter(has_fields).select(line.alias("line"))


def with_line_timestamp(lines: DataFrame) -> DataFrame:
    """Return each `line` with `ts` parsed from its trailing timestamp."""
    nanoseconds = F.substring_index("line", " ", -1).cast("decimal(22,0)")
    return lines.select(
        F.timestamp_micros((nanoseconds / 1000).cast("bigint")).alias("ts"), "line"
    )
