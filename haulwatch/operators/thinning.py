"""Simplify tracks by splitting each span at its maximum-error fix until all are within tolerance.

A span that fits in one task is simplified there. Longer spans are split iteratively by aggregating
their fixes until the parts fit. Both use the same rule, so partitioning does not affect the result.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_true
from haulwatch.functions.geo import EARTH_RADIUS_KM, haversine_km
from haulwatch.kernels.thinning import ERROR_STEP, thin_tracks
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.series import Series
from haulwatch.operators.speed import TRIP_GAP_MS, by_vehicle_time
from haulwatch.schemas import FIX_SCHEMA
from haulwatch.sinks.scratch import stage
from haulwatch.tuning import SLICE_ROWS

COLUMNS = ["log_seq", "vehicle_id", "ts", "lat", "lon"]
# A span is identified by its trip and the ``position`` of its starting split (0 for the first span).
SPAN_KEY = ("vehicle_id", "trip_no", "split_at")


def simplify(fixes: DataFrame, tolerance_km: float) -> DataFrame:
    """Return a subset of fixes from which the rest can be interpolated within ``tolerance_km``."""
    kernel = partial(
        thin_tracks, angle=tolerance_km / EARTH_RADIUS_KM, gap_ms=TRIP_GAP_MS
    )
    tracks = by_vehicle_time(fixes.select(*COLUMNS))
    if tracks.is_cut is None:
        return tracks.map_slices(kernel, COLUMNS, FIX_SCHEMA)

    is_trip_start = ~is_true(F.col("ts") - F.col("prev_ts") <= TRIP_GAP_MS)
    numbered = tracks.lag(prev_ts="ts").where(tracks.is_cut)
    numbered = numbered.running(
        position=(F.sum, F.lit(1)), trip_no=(F.sum, is_trip_start.cast("int"))
    )
    trips = numbered.rows.drop("prev_ts").withColumn(
        "split_at", F.lit(0).cast("bigint")
    )
    spans = Series(_split_long_spans(trips, tolerance_km), SPAN_KEY, ("position",))
    unsliced_tracks = tracks.where(~tracks.is_cut).map_slices(
        kernel, COLUMNS, FIX_SCHEMA
    )
    return unsliced_tracks.unionByName(
        spans.map_slices(kernel, COLUMNS, FIX_SCHEMA).distinct()
    )


def _split_long_spans(df: DataFrame, tolerance_km: float) -> DataFrame:
    """Split trips into spans that fit in one task. The fix at a split appears in both spans."""
    max_span_rows = max(2, SLICE_ROWS.get(df.sparkSession))
    columns = df.columns
    finished_dfs = []
    point = F.struct("position", "ts", "lat", "lon")
    position = F.col("position")
    while True:
        df = stage(df)
        endpoints = df.groupBy(*SPAN_KEY).agg(
            F.min(point).alias("first"), F.max(point).alias("last")
        )
        endpoints = stage(
            endpoints.where(
                F.col("last.position") - F.col("first.position") >= max_span_rows
            )
        )
        if endpoints.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, df)
        long_span_rows = lookup_join(df, endpoints, SPAN_KEY, ["position"], "inner")
        splits = long_span_rows.groupBy(*endpoints.columns).agg(
            _split_position(tolerance_km).alias("split")
        )
        df = lookup_join(df, stage(splits), SPAN_KEY, ["position"])

        is_interior = is_true(
            position.between(F.col("first.position") + 1, F.col("last.position") - 1)
        )
        finished_dfs.append(df.where(F.isnull("split") & ~is_interior).select(*columns))
        start, split = F.col("split_at"), F.col("split")
        subspan_starts = F.array(
            F.when(position <= split, start), F.when(position >= split, split)
        )
        df = df.withColumn(
            "split_at", F.explode(F.array_compact(subspan_starts))
        ).select(*columns)


def _split_position(tolerance_km: float) -> Column:
    """Return the position where the kernel would split a span, or null if it is within tolerance."""
    first, last = F.col("first"), F.col("last")
    fraction = (F.col("ts") - first.ts) / F.greatest(last.ts - first.ts, F.lit(1))
    interpolated = (
        first[name] + fraction * (last[name] - first[name]) for name in ("lat", "lon")
    )
    error_km = F.when(
        F.col("position") < last.position, haversine_km(*interpolated, "lat", "lon")
    )
    midpoint_offset = F.abs(
        2 * F.col("position") - first.position - last.position + 0.5
    )
    split_priority = F.struct(
        F.floor(error_km / EARTH_RADIUS_KM / ERROR_STEP), -midpoint_offset
    )
    return F.when(F.max(error_km) > tolerance_km, F.max_by("position", split_priority))
