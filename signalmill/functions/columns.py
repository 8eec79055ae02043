"""Small helpers for building expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier. Signal codes can contain dots, spaces and quotes."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def floor_to(number: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return number - F.pmod(number, F.lit(step))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without casting to double."""
    return F.call_function("div", floor_to(dividend, divisor), F.lit(divisor))


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Like `withColumns`, for expensive expressions that must be evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it, which would
    parse a payload repeatedly. It does not inline expressions from a generator.
    """
    input_cols = df.columns
    other_cols = (
        [c for c in input_cols if c not in exprs]
        if exprs.keys() & input_cols
        else ["*"]
    )
    computed_struct = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select(*other_cols, F.inline(F.array(computed_struct)))
