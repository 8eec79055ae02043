"""Aggregates whose result does not depend on how the rows are partitioned."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.columns import ColumnOrName


def decimal_mean(value: ColumnOrName = "value") -> Column:
    """Return the mean of a decimal column as a double, computed from the exact sum."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def comparable_mean(value: ColumnOrName = "value") -> Column:
    """Like `decimal_mean`, but use decimal division so equal means yield identical doubles."""
    return F.try_divide(F.sum(value), F.count(value)).cast("double")


def time_ordering_key(tiebreaker_col: str) -> Column:
    """Build a numeric sort key from `ts` and an integer tiebreaker, for `min_by` and `max_by`.

    A struct key would give the same order, but forces a sort-based aggregation.
    """
    return F.unix_micros("ts").cast("decimal(18,0)") * F.lit(Decimal(2**64)) + F.col(
        tiebreaker_col
    )


def latest_struct(
    columns: Sequence[ColumnOrName], order: Sequence[str] = ("ts", "id")
) -> Column:
    """Return a struct of `order` and `columns` from the latest row, ranked by `order`."""
    return F.max(F.struct(*order, *columns))
