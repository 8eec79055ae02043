"""Conversion of message values of any JSON type to stored numeric values.

A decoded value consists of three columns: `value_kind`, `value_number` (numbers and booleans) and
`value_text` (strings).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.columns import ColumnOrName, as_column
from signalmill.model import SENTINELS

# Numeric string format: an optional sign, then inf, infinity, nan or an ASCII decimal whose digits
# may be separated by single underscores. Leading and trailing whitespace is allowed.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = (
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
)
NUMERIC_TEXT_PATTERN = (
    rf"(?i)\A{_SPACE}([+-]?(?:infinity|inf|nan|{_DECIMAL_PATTERN})){_SPACE}\z"
)
BLANK_TEXT_PATTERN = rf"\A{_SPACE}\z"

CODE_NAME_LENGTH = 6
UNNAMED_CODE = "UNK"


def parse_numeric_text(text: ColumnOrName) -> Column:
    """Parse a string as a double, or return null. A plain cast also accepts `7d` and `0x1p3`."""
    token = F.regexp_extract(text, NUMERIC_TEXT_PATTERN, 1)
    return F.regexp_replace(token, "(?i)_|[+-](?=nan)", "").try_cast("double")


def numeric_value() -> Column:
    """Return the decoded value as a number, or null if it is not numeric."""
    return F.coalesce("value_number", parse_numeric_text("value_text"))


def round_to_six_decimals(number: Column) -> Column:
    """Round a finite double to six decimal places, half to even, using its exact binary value.

    Multiplying by 1e6 introduces rounding error and can produce a false tie. Dekker splitting
    (Dekker, 1971) recovers the error term, whose sign breaks the tie.
    """
    scaled = number * 1e6
    split_product = number * float(2**27 + 1)
    high = split_product - (split_product - number)
    error = (high * 1e6 - scaled) + (number - high) * 1e6
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    rounded = (
        F.rint(F.when(is_tie, scaled + F.signum(error) / 2).otherwise(scaled)) / 1e6
    )
    # From 2**33 up, adjacent doubles are more than 1e-6 apart. Adding 0.0 normalizes negative zero.
    return F.when(F.abs(number) < float(2**33), rounded + 0.0).otherwise(number)


def value_quality(number: Column) -> Column:
    """Return 'ok' or the error code name for a decoded value whose `numeric_value` is `number`."""
    kind = F.col("value_kind")
    return (
        F.when(F.isnan(number), "nan")
        .when(number == float("inf"), "inf")
        .when(number == float("-inf"), "-inf")
        .when(number.isNotNull(), "ok")
        .when(kind.isin("null", "missing"), "none")
        .when(kind != "string", "invalid_type")
        .when(F.col("value_text").rlike(BLANK_TEXT_PATTERN), "empty_string")
        .otherwise("invalid_string")
    )


def stored_value(number: Column, quality: Column) -> Column:
    """Return the rounded number if `quality` is 'ok', otherwise the matching error code."""
    value = F.when(quality == "ok", round_to_six_decimals(number))
    for name, sentinel in SENTINELS.items():
        value = value.when(quality == name, float(sentinel))
    return value


def is_invalid_value() -> Column:
    """Check for decoded values that trigger an operator warning: null, NaN, '', 'nan' or 'none'."""
    is_null_like = F.coalesce(
        F.col("value_text").rlike(r"(?i)\A(?:nan|none)?\z"), F.lit(False)
    )
    return (F.col("value_kind") == "null") | F.isnan("value_number") | is_null_like


def is_sentinel(value: ColumnOrName = "value") -> Column:
    """Check whether a stored value is one of the error codes."""
    return as_column(value).isin(*SENTINELS.values())


def is_valid(value: ColumnOrName = "value") -> Column:
    """Check whether a stored value is a real reading rather than an error code."""
    return ~is_sentinel(value)


def is_valid_measurement() -> Column:
    """Check whether a reading is neither a run status nor an error code."""
    return ~F.col("is_run_status") & is_valid()


def signal_code(prefix_length: int = CODE_NAME_LENGTH) -> Column:
    """Build a signal's short code from its controller and uppercased browse name prefix."""
    prefix = F.upper(F.substring("browse_name", 1, prefix_length))
    short_name = F.when(F.length("browse_name") > 0, prefix).otherwise(UNNAMED_CODE)
    return F.concat("controller", F.lit("_"), short_name)
