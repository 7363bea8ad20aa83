"""Gap-based sessionization for trips, episodes and engine sessions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.functions import floor_div
from haulwatch.operators.series import AggregateSpec


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    gap: int,
    aggregates: Mapping[str, AggregateSpec] | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group each key's rows into sessions whose consecutive ``ts`` differ by at most ``gap``.

    Rows are pre-aggregated into time buckets of width ``gap``, since rows in one bucket always
    belong to the same session. Only these partial aggregates are sorted, so a key's sort cost is
    bounded by its time range rather than its row count.

    Args:
        df: Rows with an integer ``ts``.
        keys: The columns to partition sessions by.
        gap: The maximum inactivity gap within a session, in the unit of ``ts``.
        aggregates: The aggregates to compute per session.
        earlier: Sessions from previous calls, which the new rows may extend or merge.

    Returns:
        The keys, ``session_no`` (1-based per key), ``start_ts``, ``end_ts`` and the aggregates.
    """
    aggregates = {
        "start_ts": (F.min, "ts"),
        "end_ts": (F.max, "ts"),
        **(aggregates or {}),
    }
    partial_sessions = (
        df.groupBy(*keys, floor_div("ts", gap))
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        .select(*keys, *aggregates)
    )
    if earlier is not None:
        partial_sessions = partial_sessions.unionByName(
            earlier.select(*keys, *aggregates)
        )
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_opens", F.coalesce(F.col("start_ts") - prev_max_end > gap, F.lit(True))
        )
        .withColumn("session_no", F.count_if("_opens").over(window).cast("int"))
        .groupBy(*keys, "session_no")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
    )
