"""Time arithmetic in integer UTC microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.columns import ColumnOrName, floor_div, floor_to
from signalmill.model import DAY, MILLISECOND, MINUTE, SECOND

# Message timestamp format: ISO 8601 in UTC with up to six fractional digits.
INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def instant(micros: int | None) -> Column:
    """Build a timestamp literal that scans can use for data skipping."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(ts: ColumnOrName, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def bucket(ts: ColumnOrName, width_micros: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), width_micros))


def utc_day(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY).cast("int"))


def legacy_bucket(ts: ColumnOrName, width_micros: int) -> Column:
    """Return the bucket label that legacy sub-second tables assigned to a timestamp.

    They added the millisecond offset within the minute to the timestamp truncated to the second,
    so seconds are double-counted and distant readings can share a label. Use this only for
    migration reconciliation.
    """
    micros = F.unix_micros(ts)
    offset_in_minute = floor_to(
        F.pmod(micros, F.lit(MINUTE)) + MILLISECOND // 2, MILLISECOND
    )
    return F.timestamp_micros(
        floor_to(micros, SECOND) + floor_to(offset_in_minute, width_micros)
    )


def parse_instant(text: Column) -> Column:
    """Parse a message timestamp, returning null for any other format or an invalid date."""
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))
