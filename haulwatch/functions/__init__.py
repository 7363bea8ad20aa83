"""Column expressions that use only Spark's built-in functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_in_integers(col_name: str, values: Iterable[int]) -> Column:
    """Like ``isin`` for a non-empty list of integers, but sends the list in a single JVM call."""
    return F.expr(f"`{col_name}` IN ({', '.join(f'{value:d}L' for value in values)})")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))
