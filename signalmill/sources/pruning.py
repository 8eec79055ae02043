"""Time filters that enable partition pruning and row group skipping."""

import operator
import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.columns import floor_to
from signalmill.functions.time import from_micros, instant
from signalmill.model import MINUTE

# A multiple of every resolution, so no bucket crosses a period boundary.
PERIOD = 15 * MINUTE
_MAX_RANGES = 8


def get_max_timestamp_us(df: DataFrame) -> int | None:
    """Return the max `ts` in microseconds, scanning only the latest day partition if possible."""
    max_ts = F.unix_micros(F.max("ts"))
    days = re.findall(r"/day=(\d{4}-\d\d-\d\d)/", " ".join(df.inputFiles()))
    if days and "day" in df.columns:
        (max_us,) = (
            df.filter(F.col("day") == date.fromisoformat(max(days))).agg(max_ts).first()
        )
        if max_us is not None:
            return max_us
    return df.agg(max_ts).first()[0]


def filter_since(df: DataFrame, start_us: int | None) -> DataFrame:
    """Return the rows at or after `start_us`, or all rows if it is None."""
    if start_us is None:
        return df
    if "day" in df.columns:
        df = df.filter(F.col("day") >= from_micros(start_us).date())
    return df.filter(F.col("ts") >= instant(start_us))


@dataclass(frozen=True)
class Periods:
    """The 15-minute periods that contain a set of rows, sorted by start time.

    Their count is bounded by the time span of the data. A streaming batch covers one or two, plus
    a few more if it has late readings, so its cost does not grow with the size of the day or table.
    """

    starts: Sequence[int]

    @staticmethod
    def aggregate(ts_col: str = "ts") -> Column:
        """Return an aggregate expression for the sorted, distinct period `starts`."""
        return F.sort_array(F.collect_set(floor_to(F.unix_micros(ts_col), PERIOD)))

    @classmethod
    def of(cls, df: DataFrame, ts_col: str = "ts") -> "Periods":
        return cls(df.agg(cls.aggregate(ts_col)).first()[0])

    @property
    def days(self) -> list[date]:
        return sorted({from_micros(start).date() for start in self.starts})

    def touch(self, start_us: int, end_us: int) -> bool:
        """Return whether the inclusive range from `start_us` to `end_us` overlaps any period."""
        return bisect_right(self.starts, start_us - PERIOD) < bisect_right(
            self.starts, end_us
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these periods. If they are sparse, whole periods in between may remain."""
        if not self.starts:
            return df.limit(0)
        if "day" in df.columns:
            df = df.filter(F.col("day").isin(self.days))
        return df.filter(self.may_hold("ts"))

    def may_hold(self, ts_col: str) -> Column:
        """Return a pushdown predicate that matches at least every timestamp in these periods."""
        predicates = (
            F.col(ts_col).between(*map(instant, bounds)) for bounds in self._ranges()
        )
        return reduce(operator.or_, predicates)

    def _ranges(self) -> list[tuple[int, int]]:
        """Merge the periods into at most `_MAX_RANGES` ranges, splitting at the largest gaps."""
        starts = self.starts
        indices_by_gap = sorted(
            range(1, len(starts)), key=lambda i: starts[i - 1] - starts[i]
        )
        split_indices = sorted(indices_by_gap[: _MAX_RANGES - 1])
        return [
            (starts[start_idx], starts[end_idx - 1] + PERIOD - 1)
            for start_idx, end_idx in zip(
                [0, *split_indices], [*split_indices, len(starts)]
            )
        ]
