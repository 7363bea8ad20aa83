"""Column expressions shared by several operators. They use only Spark's built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is much faster and gives the same result for ASCII-only text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def record(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array, doubling the stride in each pass."""
    levels = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))

    def add_shifted(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    return F.aggregate(levels, numbers, add_shifted)


def search_sorted(value: Column, sorted_array: Column) -> Column:
    """Count elements <= ``value`` in a constant ascending array by binary search; 0 for null."""
    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))

    def bisect_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(bits, F.lit(0), bisect_step)


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions with ``temp_cols``."""
    aliased_cols = (col.alias(name) for name, col in temp_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`pack_columns` and append ``result_cols``, replacing columns of the same name."""
    original_row = F.col("row").dropFields(*result_cols).alias("row")
    return packed_df.select(original_row, *result_cols).select("row.*", *result_cols)
