"""Trips, usage, speeding, spike detection and resampling over each vehicle's GPS track."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.functions import floor_div, is_true
from haulwatch.functions.clock import HOUR_MS, MINUTE_MS, event_date
from haulwatch.functions.geo import haversine_km
from haulwatch.operators.series import Series
from haulwatch.operators.sessions import sessions
from haulwatch.operators.speed import (
    TRIP_GAP_MS,
    by_vehicle_time,
    is_valid_trip_move,
    is_plausible,
    moves_with_speed,
    compute_moves,
)

# A vehicle below this speed is considered idle.
MOVING_THRESHOLD_KMH = 5


def trips(fixes: DataFrame) -> DataFrame:
    """Return one row per trip with its start, end, fix count and km summed over valid moves."""
    position = F.struct("ts", "log_seq", "lat", "lon")
    aggregations = {
        "first": (F.min, position),
        "last": (F.max, position),
        "fixes": (F.sum, F.lit(1)),
        "km": (F.sum, F.when(is_valid_trip_move(), F.col("km")).otherwise(0.0)),
    }
    return sessions(
        compute_moves(fixes).rows, ["vehicle_id"], TRIP_GAP_MS, aggregations
    ).select(
        "vehicle_id",
        F.col("session_no").alias("trip_no"),
        "start_ts",
        F.col("first.lat").alias("start_lat"),
        F.col("first.lon").alias("start_lon"),
        "end_ts",
        F.col("last.lat").alias("end_lat"),
        F.col("last.lon").alias("end_lon"),
        "fixes",
        "km",
    )


def compute_daily_usage(fixes: DataFrame) -> DataFrame:
    """Compute km, moving time, idle time and cumulative km per vehicle and date."""
    is_moving = F.col("km") >= F.col("elapsed_ms") / (HOUR_MS / MOVING_THRESHOLD_KMH)
    cumulative_window = Window.partitionBy("vehicle_id").orderBy("usage_date")
    return (
        compute_moves(fixes)
        .rows.where(is_valid_trip_move())
        .groupBy("vehicle_id", event_date("ts").alias("usage_date"))
        .agg(
            F.sum("km").alias("km"),
            F.sum(F.when(is_moving, F.col("elapsed_ms")).otherwise(0)).alias(
                "moving_ms"
            ),
            F.sum(F.when(is_moving, 0).otherwise(F.col("elapsed_ms"))).alias("idle_ms"),
        )
        .withColumn("total_km", F.sum("km").over(cumulative_window))
    )


def detect_speeding_episodes(fixes: DataFrame, limit_kmh: float) -> DataFrame:
    """Group consecutive fixes above the speed limit into episodes with fix count and peak speed."""
    is_speeding = F.col("speed_kmh") > limit_kmh
    # Gaps and islands: the running count of non-speeding fixes is constant within an episode.
    islands = moves_with_speed(fixes).running(
        calm_fixes=(F.sum, (~is_speeding).cast("int"))
    )
    aggregations = {"fixes": (F.sum, F.lit(1)), "peak_kmh": (F.max, "speed_kmh")}
    island_key = ["vehicle_id", "calm_fixes"]
    episodes = sessions(
        islands.rows.where(is_speeding), island_key, TRIP_GAP_MS, aggregations
    )
    return episodes.select("vehicle_id", "start_ts", "end_ts", *aggregations)


def flag_spikes(fixes: DataFrame) -> Series:
    """Return moves with an ``is_spike`` flag for GPS outliers.

    A fix is a spike if the moves to and from it are both implausible, but the direct move from the
    previous fix to the next is plausible.
    """

    def is_reachable(start: str, end: str) -> Column:
        km = haversine_km(f"{start}lat", f"{start}lon", f"{end}lat", f"{end}lon")
        return is_plausible(km, F.col(f"{end}ts") - F.col(f"{start}ts"))

    is_spike = (
        ~is_reachable("prev_", "")
        & ~is_reachable("", "next_")
        & is_reachable("prev_", "next_")
    )
    with_neighbours = compute_moves(fixes).lead(
        next_ts="ts", next_lat="lat", next_lon="lon"
    )
    return with_neighbours.assign(is_spike=is_true(is_spike))


def resample(fixes: DataFrame) -> DataFrame:
    """Resample each vehicle's position to whole minutes, interpolating linearly within trips."""
    # Deduplicate fixes with the same ts, keeping the last to arrive. Sorting it first among its
    # ties makes it the only one preceded solely by earlier timestamps, and the max of those
    # preceding rows is the previous fix.
    with_tiebreaker = fixes.withColumn("tie", F.bitwise_not("log_seq"))
    segments = (
        Series.of(with_tiebreaker, ["vehicle_id"], ["ts", "tie"])
        .preceding(start=(F.max, F.struct("ts", "log_seq", "lat", "lon")))
        .rows.where(~F.col("start.ts").eqNullSafe(F.col("ts")))
    )
    gap_ms = F.col("ts") - F.col("start.ts")
    range_start = F.when(gap_ms <= TRIP_GAP_MS, F.col("start.ts") + 1).otherwise(
        F.col("ts")
    )
    last_minute = floor_div("ts", MINUTE_MS) * MINUTE_MS
    is_interpolated = F.col("minute_ts") != F.col("ts")

    def interpolate(column: str) -> Column:
        start = F.col("start")[column]
        fraction = (F.col("minute_ts") - F.col("start.ts")) / gap_ms
        interpolated = start + (F.col(column) - start) * fraction
        return (
            F.when(is_interpolated, interpolated).otherwise(F.col(column)).alias(column)
        )

    minutes = F.sequence(last_minute, range_start, F.lit(-MINUTE_MS))
    return (
        segments.where(last_minute >= range_start)
        .withColumn("minute_ts", F.explode(minutes))
        .select(
            "vehicle_id",
            "minute_ts",
            interpolate("lat"),
            interpolate("lon"),
            is_interpolated.alias("interpolated"),
        )
    )
