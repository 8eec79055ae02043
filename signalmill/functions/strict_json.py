"""Strict JSON parsing on top of Spark's lenient parser, preserving each value's JSON type.

The only extension is that unquoted NaN, Infinity and -Infinity parse as numbers, since pollers
emit them. For duplicate keys, the last value is used. Number length is unlimited. Input nested
about 1,000 levels deep is treated as undecodable, so that a single payload cannot overflow the
recursive parser's stack.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import quote_identifier, with_columns_evaluated_once
from signalmill.functions.time import parse_instant

_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNumLen": str(2**31 - 1),
}
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
# Infinity literals that Spark's parser accepts but this module rejects.
_NONSTANDARD_NUMBER_PATTERN = r"INF|\+Infinity"


def object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema of variant fields. A missing key is SQL null; a JSON null is not."""
    return (
        "struct<" + ", ".join(f"{quote_identifier(key)}: variant" for key in keys) + ">"
    )


def _parse_with_checksum(text: Column, schema: str) -> Column:
    """Parse `text` inside a JSON envelope that ends with a checksum of the text.

    `from_json` stops after the first value and ignores trailing content. It only reaches the
    checksum if the input is complete and has no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"values":['), text, F.lit('],"seal":'), checksum, F.lit("}")
    )
    return F.from_json(
        envelope, f"values array<{schema}>, seal bigint, error string", _OPTIONS
    )


def _is_single_value(text: Column, envelope: Column) -> Column:
    has_inf = text.contains("INF") | text.contains("+Inf")
    bad_inf = has_inf & F.regexp_replace(text, _STRING_TOKEN, "").rlike(
        _NONSTANDARD_NUMBER_PATTERN
    )
    is_fully_parsed = envelope["error"].isNull() & (
        envelope["seal"] == F.xxhash64(text)
    )
    return is_fully_parsed & (F.size(envelope["values"]) == 1) & ~bad_inf


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value."""
    return _is_single_value(text, _parse_with_checksum(text, "string"))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into `output_col`; null unless it is a single JSON value matching `schema`."""
    # There is no parser option for this. Without it, a duplicate key in a variant fails the parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = F.col("_sealed")
    value = F.when(_is_single_value(text, envelope), F.get(envelope["values"], 0))
    parsed_df = with_columns_evaluated_once(
        df, _sealed=_parse_with_checksum(text, schema)
    )
    return with_columns_evaluated_once(parsed_df, **{output_col: value}).drop("_sealed")


def json_kind(variant_type: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type, or 'missing' for an absent value."""
    return (
        F.when(variant_type.isNull(), "missing")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _is_fractional(variant_type: Column) -> Column:
    """Check for DECIMAL or DOUBLE, the only parsed JSON types whose names start with 'D'."""
    return variant_type.startswith("D")


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to string, boolean, int, double or timestamp; null on a type mismatch."""
    if data_type == "timestamp":
        return parse_instant(cast_variant(value, "string"))
    actual = F.schema_of_variant(value)
    if data_type == "double":
        return F.when(
            (actual == "BIGINT") | _is_fractional(actual), value.try_cast("double")
        )
    expected = {"string": "STRING", "boolean": "BOOLEAN", "int": "BIGINT"}[data_type]
    return F.when(actual == expected, value.try_cast(data_type))


def variant_to_json(value: Column) -> Column:
    """Serialize a variant, preserving its JSON type. `to_json` quotes NaN and turns 2.0 into 2."""
    double_str = value.try_cast("double").cast("string")
    fractional_json = F.when(_is_fractional(F.schema_of_variant(value)), double_str)
    return F.coalesce(fractional_json, F.to_json(value), F.lit("null"))


def json_object(fields: Mapping[str, Column]) -> Column:
    """Build a JSON object string from already serialized field values."""
    parts = []
    for key, value_json in fields.items():
        parts += [F.lit(("," if parts else "{") + json.dumps(key) + ":"), value_json]
    return F.concat(*parts, F.lit("}"))
