"""Build the active road network's points, segments and junctions, and match fixes to it.

Each road is a single input row, so its points are sorted within that row without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column, floor_div
from haulwatch.functions.geo import haversine_km, is_valid_coordinate
from haulwatch.operators.proximity import Neighbourhood
from haulwatch.sinks.scratch import stage

MATCH_RADIUS_KM = 1.0
# Segments per window partition along a road. Points on block boundaries count as junctions.
SEGMENTS_PER_BLOCK = 512
# Link each junction to the junctions at these offsets along its road. The shortcut edges bound the
# number of hops a path needs on a road with many junctions.
LINK_STRIDES = (1, 8, 64)


def road_points(routes: DataFrame) -> DataFrame:
    """Return one row per valid point, numbered by ``point_no`` in km order.

    Each row has the point's ``km``, ``lat`` and ``lon``, the same fields for the ``previous``
    point, and the road's ``first_km``, ``last_km`` and point count (``points``).
    """

    def to_sortable_struct(point: Column, position: Column) -> Column:
        return F.struct(
            F.coalesce(point.km, F.lit(0.0)).alias("km"),
            position.alias("position"),
            point.lat.alias("lat"),
            point.lon.alias("lon"),
        )

    def is_valid_point(point: Column) -> Column:
        return is_valid_coordinate(point.lat, point.lon) & (
            F.abs(point.km) < float("inf")
        )

    sorted_points = F.sort_array(
        F.filter(F.transform("points", to_sortable_struct), is_valid_point)
    )
    prev_points = F.slice(F.array_prepend("own", F.lit(None)), 1, F.size("own")).alias(
        "previous"
    )
    return (
        routes.select("road", sorted_points.alias("own"))
        .select(
            "road",
            F.try_element_at("own", F.lit(1)).km.alias("first_km"),
            F.try_element_at("own", F.lit(-1)).km.alias("last_km"),
            F.size("own").alias("points"),
            F.arrays_zip("own", prev_points).alias("pairs"),
        )
        .select("*", F.posexplode("pairs").alias("index", "pair"))
        .select(
            "road",
            (F.col("index") + 1).alias("point_no"),
            "pair.own.km",
            "pair.own.lat",
            "pair.own.lon",
            "pair.previous",
            "first_km",
            "last_km",
            "points",
        )
    )


def build_segments(points: DataFrame) -> DataFrame:
    """Return segments between consecutive points, with km-marker and great-circle distances."""
    return points.where(F.col("point_no") > 1).withColumns(
        {
            "dist_km": F.abs(F.col("km") - F.col("previous.km")),
            "direct_km": haversine_km("previous.lat", "previous.lon", "lat", "lon"),
        }
    )


def driving_seconds(km: ColumnOrName, speed_kmh: ColumnOrName) -> Column:
    """Return the travel time in seconds for a distance at constant speed."""
    return as_column(km) / as_column(speed_kmh) * 3600


def match_to_roads(
    fixes: DataFrame, routes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``road``, ``km`` and ``distance_km`` of each fix's nearest road point within 1 km."""
    targets = road_points(routes).select(
        "road",
        "km",
        "first_km",
        "last_km",
        F.col("lat").alias("to_lat"),
        F.col("lon").alias("to_lon"),
    )
    return Neighbourhood(MATCH_RADIUS_KM).nearest(
        fixes, stage(targets), probe_key=["log_seq"], ties=["road", "km"], how=how
    )


def find_junctions(points: DataFrame) -> DataFrame:
    """Return the points where roads meet or a block starts, with one ``node`` ID per location."""
    is_block_start = F.col("point_no") % SEGMENTS_PER_BLOCK == 1
    nodes = (
        points.groupBy("lat", "lon")
        .agg(((F.count("*") > 1) | F.bool_or(is_block_start)).alias("is_junction"))
        .where("is_junction")
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Materialize the nodes so that their IDs are stable across task retries.
    return points.join(stage(nodes), ["lat", "lon"]).select(
        "road", "point_no", "km", "node"
    )


def find_adjacent_junctions(points: DataFrame, junctions: DataFrame) -> DataFrame:
    """Find the road's nearest junction in each direction for the segment ending at each point."""
    block_window = Window.partitionBy("road", "block")
    backward = block_window.orderBy("point_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward = block_window.orderBy(F.desc("point_no")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    junction = F.struct(
        F.col("node").alias("exit"), F.col("km").alias("exit_km")
    ).alias("junction")
    nearest = (
        F.last("junction", ignorenulls=True).over(window)
        for window in (backward, forward)
    )
    join_keys = ["road", "point_no"]
    return (
        _assign_blocks(
            points.join(junctions.select(*join_keys, junction), join_keys, "left")
        )
        .withColumn("exits", F.array(*nearest))
        .where(F.col("block") == _previous_segment_block())
        .select(*join_keys, F.inline("exits"))
        .dropna(subset="exit")
    )


def build_junction_edges(
    junctions: DataFrame, limit_m: int, with_legs: bool = False
) -> DataFrame:
    """Build edges (``a``, ``b``) between junctions on a road, with ``length`` up to ``limit_m``.

    Args:
        with_legs: Add ``legs``, holding the edge's road, start km and end km for each direction.
    """

    def make_leg(start: str, end: str) -> Column:
        return F.struct(
            "road", F.col(start).alias("start_km"), F.col(end).alias("end_km")
        )

    legs = (
        [F.array(make_leg("km", "end.km"), make_leg("end.km", "km")).alias("legs")]
        if with_legs
        else []
    )
    window = Window.partitionBy("road", "block").orderBy("point_no")
    block_junctions = _assign_blocks(junctions).withColumn(
        "metre", F.round(F.col("km") * 1000)
    )
    targets = F.array(
        *(F.lead(F.struct("node", "metre", "km"), n).over(window) for n in LINK_STRIDES)
    )
    length = F.col("end.metre") - F.col("metre")
    return (
        block_junctions.withColumn("ends", targets)
        .withColumn("end", F.explode("ends"))
        .where((length <= limit_m) & (F.col("node") != F.col("end.node")))
        .select(
            F.col("node").alias("a"),
            F.col("end.node").alias("b"),
            length.cast("bigint").alias("length"),
            *legs,
        )
    )


def _previous_segment_block() -> Column:
    return floor_div(F.col("point_no") - 2, SEGMENTS_PER_BLOCK)


def _assign_blocks(points: DataFrame) -> DataFrame:
    """Assign each point to the ``block`` of both adjacent segments, duplicating boundary points."""
    blocks = F.sequence(
        _previous_segment_block(), floor_div(F.col("point_no") - 1, SEGMENTS_PER_BLOCK)
    )
    return points.withColumn("block", F.explode(blocks))
