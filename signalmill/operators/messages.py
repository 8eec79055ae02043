"""Convert between JSON payloads and typed rows. All steps are row-wise, for batch and streaming."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions import strict_json
from signalmill.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
)
from signalmill.model import (
    KEYS_TO_LOAD,
    KEYS_TO_SCALE,
    MESSAGE_FIELDS,
    RAW_TOPIC,
    NameMapping,
)

VALUE_COLUMNS = ["value_kind", "value_number", "value_text"]
DECODED_COLUMNS = [
    column
    for key in MESSAGE_FIELDS
    for column in (VALUE_COLUMNS if key == "value" else [key])
]
BODY_TYPE = strict_json.object_schema(MESSAGE_FIELDS)

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def _resolve_wire_keys(wire_keys: NameMapping) -> dict[str, str]:
    return {key: (wire_keys or {}).get(key, key) for key in MESSAGE_FIELDS}


def wire_schema(wire_keys: NameMapping) -> str:
    """Return `BODY_TYPE` with a feed's own key names. Either schema can be cast to the other."""
    wire_names = list(_resolve_wire_keys(wire_keys).values())
    if len(set(wire_names)) < len(wire_names) or set(wire_keys or {}) - set(
        MESSAGE_FIELDS
    ):
        raise ValueError(
            f"wire_keys must give distinct names to some of {list(MESSAGE_FIELDS)}"
        )
    return strict_json.object_schema(wire_names)


def parse_payloads(messages: DataFrame, wire_keys: NameMapping = None) -> DataFrame:
    """Add `body`, a struct of one variant per message key; null unless `payload` is an object.

    `wire_keys` maps message keys to the names that a feed uses instead.
    """
    parsed = strict_json.with_parsed_json(
        messages, "body", F.col("payload"), wire_schema(wire_keys)
    )
    return (
        parsed.withColumn("body", F.col("body").cast(BODY_TYPE))
        if wire_keys
        else parsed
    )


def is_object() -> Column:
    """Return whether the payload parsed as a single JSON object."""
    return F.col("body").isNotNull()


def has_keys(keys: Iterable[str], body: ColumnOrName = "body") -> Column:
    """Return whether `body` is an object with all of `keys`. A JSON null counts as present."""
    return reduce(operator.and_, (as_column(body)[key].isNotNull() for key in keys))


def missing_keys(keys: Iterable[str]) -> Column:
    """Return the `keys` missing from `body` as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(F.isnull(f"body.{key}"), key) for key in sorted(keys))
    )


def read_fields(
    parsed: DataFrame, keys: Iterable[str] = tuple(MESSAGE_FIELDS)
) -> DataFrame:
    """Add a typed column for each of `keys`, null if the field is missing or has the wrong type.

    The value expands to `value_kind`, `value_number` and `value_text`, plus `value_type`, which
    distinguishes integers (BIGINT) from numbers written with a fraction or an exponent.
    """
    fields = {}
    for key in keys:
        fields |= _typed_columns(key)
    if "value_kind" in fields:
        parsed = with_columns_evaluated_once(
            parsed, value_type=F.schema_of_variant("body.value")
        )
    return with_columns_evaluated_once(parsed, **fields)


@cache
def _typed_columns(key: str) -> Mapping[str, Column]:
    """Build the column expressions for one key. Cached, as every micro-batch needs them."""
    field = F.col(f"body.{key}")
    if key != "value":
        return {key: strict_json.cast_variant(field, MESSAGE_FIELDS[key])}
    kind = strict_json.json_kind(F.col("value_type"))
    return {
        "value_kind": kind,
        "value_number": F.when(
            kind.isin("number", "boolean"), field.try_cast("double")
        ),
        "value_text": F.when(kind == "string", field.try_cast("string")),
    }


def decode(
    messages: DataFrame,
    keys: Iterable[str] = tuple(MESSAGE_FIELDS),
    wire_keys: NameMapping = None,
) -> DataFrame:
    """Parse each `payload` into typed columns. No message is dropped."""
    return read_fields(parse_payloads(messages, wire_keys), keys)


def non_object_verdict() -> Column:
    """Classify a non-object payload as 'not_object' if it is valid JSON, else 'undecodable'."""
    return F.when(strict_json.is_json(F.col("payload")), "not_object").otherwise(
        "undecodable"
    )


def validate(messages: DataFrame) -> DataFrame:
    """Check each message for the keys its next stage requires, adding `verdict` and `missing`."""
    missing = F.when(
        F.col("topic") == RAW_TOPIC, missing_keys(KEYS_TO_SCALE)
    ).otherwise(missing_keys(KEYS_TO_LOAD))
    verdict = (
        F.when(~is_object(), non_object_verdict())
        .when(F.col("missing").isNotNull(), "missing_keys")
        .otherwise("ok")
    )
    return (
        parse_payloads(messages)
        .withColumn("missing", F.when(is_object() & (missing != ""), missing))
        .withColumn("verdict", verdict)
    )


def encode(wire_keys: NameMapping = None) -> Column:
    """Serialize typed message columns to JSON. Supports number, boolean, string and null values."""
    kind = F.col("value_kind")
    number = F.col("value_number")
    # Serialize the value separately from the other fields, because `to_json` would quote NaN.
    value_json = (
        F.when(kind == "boolean", (number != 0).cast("string"))
        .when(kind == "number", number.cast("string"))
        .when(kind == "string", F.to_json(F.col("value_text").cast("variant")))
        .otherwise("null")
    )
    wire_names = _resolve_wire_keys(wire_keys)
    prefix = F.lit("{" + json.dumps(wire_names.pop("value")) + ":")
    other_fields = F.struct(
        *(F.col(key).alias(name) for key, name in wire_names.items())
    )
    suffix = F.substr(F.to_json(other_fields, _WRITE_OPTIONS), F.lit(2))
    return F.concat(prefix, value_json, F.lit(","), suffix)


def field_text(key: str) -> Column:
    """Return the JSON text of a `body` field, even if it does not have the expected type."""
    return strict_json.variant_to_json(F.col(f"body.{key}"))


def reencode(wire_keys: NameMapping = None, **overrides: Column) -> Column:
    """Serialize `body` without its extra keys. `overrides` gives new JSON text for some fields."""
    json_by_key = {key: field_text(key) for key in MESSAGE_FIELDS} | overrides
    wire_names = _resolve_wire_keys(wire_keys)
    return strict_json.json_object(
        {wire_names[key]: text for key, text in json_by_key.items()}
    )
