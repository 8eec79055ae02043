"""Serialization to line protocol, the ingestion format of time-series databases."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.columns import is_finite


def _format_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, without scientific notation.

    Uses Arrow because Java before version 19 prints extra digits for some doubles.
    """

    @F.arrow_udf("string")
    def format_doubles(numbers: pa.Array) -> pa.Array:
        strings = pc.cast(numbers, pa.string())
        is_scientific = pc.fill_null(pc.match_substring(strings, "e"), False)
        positional = [
            np.format_float_positional(value, trim="-")
            for value in numbers.filter(is_scientific).to_pylist()
        ]
        return pc.replace_with_mask(
            strings, is_scientific, pa.array(positional, pa.string())
        )

    # Adding 0.0 normalizes negative zero.
    return format_doubles(F.when(is_finite(number), number + 0.0))


def _escape(text: Column, char_class: str) -> Column:
    """Backslash-escape line breaks and any character in the regex class `char_class`."""
    escaped = F.regexp_replace(text, f"([{char_class}])", r"\\$1")
    return F.replace(
        F.replace(escaped, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )


def format_point(
    measurement: str,
    string_fields: Sequence[str],
    numeric_fields: Sequence[str],
    tags: Sequence[str] = (),
) -> Column:
    """Format a row as a line-protocol point at `ts`, with fields in alphabetical order.

    Null, NaN and infinite fields are omitted, as are null and empty tags.
    """
    quote = F.lit('"')
    values = {
        name: F.concat(quote, _escape(F.col(name), r'"\\'), quote)
        for name in string_fields
    }
    values |= {name: _format_decimal(F.col(name)) for name in numeric_fields}
    field_pairs = [F.concat(F.lit(f"{name}="), values[name]) for name in sorted(values)]
    tag_pairs = [
        F.when(
            F.length(name) > 0,
            F.concat(F.lit(f"{name}="), _escape(F.col(name), r",= \\")),
        )
        for name in sorted(tags)
    ]
    timestamp_ns = F.unix_micros("ts").cast("decimal(19,0)") * 1000
    return F.concat_ws(
        " ",
        F.concat_ws(",", _escape(F.lit(measurement), ", "), *tag_pairs),
        F.concat_ws(",", *field_pairs),
        timestamp_ns.cast("string"),
    )


def has_fields(string_fields: Sequence[str], numeric_fields: Sequence[str]) -> Column:
    """Check whether a point has at least one writable field, as line protocol requires."""
    has_any_field = F.lit(False)
    for name in string_fields:
        has_any_field |= F.col(name).isNotNull()
    for name in numeric_fields:
        has_any_field |= is_finite(name)
    return has_any_field
