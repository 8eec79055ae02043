"""Readers for a plant's manually maintained lists: controllers with their signals, and scaling rules.

Each list is a Parquet table or a JSON or YAML file. For JSON and YAML, `list_path` is the key path
to a nested list, and `field_names` maps schema field names to source field names. Other fields are
ignored.
"""

import json
import logging
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from signalmill import filesystem
from signalmill.model import CONFIG_SCHEMA, RULE_SCHEMA, NameMapping
from signalmill.operators.settings import resolve_settings
from signalmill.sources.tables import empty_dataframe
from signalmill.workspace import materialize

_TEXT_SUFFIXES = (".json", ".yaml", ".yml")

log = logging.getLogger(__name__)


def read_controllers(
    spark: SparkSession,
    location: str,
    list_path: Sequence[str] = (),
    field_names: NameMapping = None,
) -> DataFrame:
    """Read the controller list.

    A JSON or YAML file with no valid signals is rejected, since all samples would be dropped.
    """
    config = _read_list(spark, location, CONFIG_SCHEMA, list_path, field_names)
    if location.endswith(_TEXT_SUFFIXES) and resolve_settings(config).isEmpty():
        raise ValueError(
            f"{location} has no signal with a controller, route_name and browse_name"
        )
    return config


def read_settings(spark: SparkSession, location: str) -> DataFrame:
    """Return a materialized snapshot of the effective settings from a controller list."""
    return materialize(resolve_settings(read_controllers(spark, location)))


def read_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return a materialized snapshot of the scaling rules."""
    return materialize(_read_list(spark, location, RULE_SCHEMA))


def read_rules_or_empty(
    spark: SparkSession,
    location: str,
    list_path: Sequence[str] = (),
    field_names: NameMapping = None,
) -> DataFrame:
    """Like `read_rules`, but return an empty DataFrame on a read error so the job keeps running."""
    try:
        rules = _read_list(spark, location, RULE_SCHEMA, list_path, field_names)
        # Force the read with a no-op sink so a later write failure is not mistaken for bad input.
        rules.write.format("noop").mode("append").save()
    except (ValueError, Py4JJavaError, PySparkException) as error:
        log.error(
            "cannot read the rules at %s, so values stay unscaled: %s", location, error
        )
        return empty_dataframe(spark, RULE_SCHEMA)
    return materialize(rules)


def _read_list(
    spark: SparkSession,
    location: str,
    schema: str,
    list_path: Sequence[str] = (),
    field_names: NameMapping = None,
) -> DataFrame:
    """Read a Parquet table or a JSON or YAML list.

    For a list, the schema's first column is populated with each entry's 1-based position.
    """
    if not location.endswith(_TEXT_SUFFIXES):
        return spark.read.schema(schema).parquet(location)
    text = filesystem.read_text(spark, location)
    parsed = json.loads(text) if location.endswith(".json") else _parse_yaml(text)
    for key in list_path:
        parsed = parsed.get(key) if isinstance(parsed, dict) else None
    if not isinstance(parsed, list):
        raise ValueError(
            f"{location} has no list at {' > '.join(list_path) or 'its top'}"
        )

    position_field, *fields = StructType.fromDDL(schema)
    list_type = ArrayType(StructType(fields))
    normalized_json = json.dumps(
        _map_field_names(parsed, list_type, field_names or {}), default=str
    )
    entries = F.posexplode(
        F.from_json(F.lit(normalized_json), list_type, {"mode": "FAILFAST"})
    )
    position_col = (F.col("pos").cast("bigint") + 1).alias(position_field.name)
    return (
        spark.range(0, 1, numPartitions=1).select(entries).select(position_col, "col.*")
    )


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading YAML needs PyYAML; JSON and Parquet do not"
        ) from error
    try:
        return yaml.safe_load(text) or []
    except yaml.YAMLError as error:
        raise ValueError(f"not valid YAML: {error}") from error


def _map_field_names(
    value: Any, data_type: DataType, field_names: dict[str, str]
) -> Any:
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [
            _map_field_names(item, data_type.elementType, field_names) for item in value
        ]
    if isinstance(data_type, StructType) and isinstance(value, dict):
        record = {
            field.name: value.get(field_names.get(field.name, field.name))
            for field in data_type
        }
        return {
            name: _map_field_names(item, data_type[name].dataType, field_names)
            for name, item in record.items()
        }
    return value
