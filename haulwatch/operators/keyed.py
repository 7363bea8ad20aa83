"""Per-key deduplication, top-N selection and key constraint checks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName


class ConstraintError(ValueError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``. Each task shuffles only one row per key."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return each key's first row by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order_by``, with their ``rank``.

    Spark applies the limit in each task before the shuffle, so a hot key adds no extra cost.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def filter_by_vehicles(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Keep the rows whose ``vehicle_id`` appears in ``vehicles``, which may contain duplicates."""
    return df.join(vehicles.select("vehicle_id").distinct(), "vehicle_id", "semi")


def require_unique_key(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def require_key(df: DataFrame, key: str, required_cols: Sequence[str] = ()) -> None:
    """Raise ``ConstraintError`` if ``key`` has duplicates, or it or a required column has nulls."""
    violation = (
        df.groupBy(key)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(require_unique_key([key, *required_cols])).alias("gaps"),
        )
        .where((F.col("copies") > 1) | (F.col("gaps") > 0))
        .first()
    )
    if violation is not None:
        raise ConstraintError(
            f"{key} {violation[key]} has {violation.copies} rows, {violation.gaps} of them with nulls"
        )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
