"""Road network jobs: ingestion, travel time estimation and map matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import clamp
from haulwatch.operators import map_matching, road_files, roads
from haulwatch.operators.alerts import is_speeding
from haulwatch.operators.graph import connected_components, distances_to_groups
from haulwatch.operators.keyed import get_top_n_per_key, get_latest_per_key
from haulwatch.operators.series import Series
from haulwatch.operators.speed import (
    FAST_KMH,
    SLOW_KMH,
    USUAL_KMH,
    moves_with_speed,
    compute_moves,
)
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.snapshots import publish_version
from haulwatch.sources.inputs import Inputs

SECTION_KM = 10
HOUR_OF_DRIVING_M = USUAL_KMH * 1000


@job
def road_network_load(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Load road files into a table of drivable roads, with points ordered by km.

    A drivable road has at least two points. Unreadable files are recorded without failing the load.

    Returns:
        One row per file, road and point.
    """
    run = Run(spark, settings, "road_network_load")
    drivable_roads = _read_route_files(run).where(F.size("points") >= 2).drop("survey")
    return run.snapshot("road_points").replace(
        road_files.explode_points(drivable_roads)
    )


@job
def road_sources_merge(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Merge road surveys into one network, using dense points for 200 km, then coarse points.

    The network is also written as JSON, one ``{name: [points]}`` object per line.

    Returns:
        One row per road and point, with its source file. Only the latest dense and the latest
        coarse survey of each road are used.
    """
    run = Run(spark, settings, "road_sources_merge")
    network = run.snapshot("roads").replace(
        road_files.merge_surveys(_read_route_files(run))
    )
    points = F.transform(
        "points", lambda point: point.dropFields("position", "survey", "file_id")
    )
    lines = network.where(F.size("points") > 0).select(
        F.to_json(F.create_map("road", points))
    )
    publish_version(
        run.folder / "network", lambda staging_dir: lines.write.text(staging_dir.path)
    )
    return road_files.explode_points(network)


@job
def route_segments(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Split roads into segments between consecutive points, with road and great-circle distances.

    Returns:
        One row per road and segment, numbered in km order.
    """
    return roads.build_segments(
        roads.road_points(Inputs(spark, settings).table("road_routes"))
    ).select(
        "road",
        (F.col("point_no") - 1).alias("segment_no"),
        F.col("previous.km").alias("from_km"),
        F.col("km").alias("to_km"),
        "dist_km",
        "direct_km",
    )


@job
def route_eta(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute travel times along each road, in both directions, at slow, typical and fast speeds.

    Returns:
        One row per road point and speed, with the travel time in seconds from the previous point,
        from the start of the road and from its end.
    """
    distances_km = {
        "segment_s": F.zeroifnull(F.col("km") - F.col("previous.km")),
        "eta_s": F.col("km") - F.col("first_km"),
        "return_eta_s": F.col("last_km") - F.col("km"),
    }
    return (
        roads.road_points(Inputs(spark, settings).table("road_routes"))
        .where(F.col("points") >= 2)
        .withColumn("speed_kmh", F.explode(F.lit([SLOW_KMH, USUAL_KMH, FAST_KMH])))
        .select(
            "road",
            "point_no",
            "speed_kmh",
            "km",
            *(
                roads.driving_seconds(km, "speed_kmh").alias(name)
                for name, km in distances_km.items()
            ),
        )
    )


@job
def fix_road_matching(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Match each GPS fix to the nearest road point within 1 km. Unmatched fixes get nulls.

    Returns:
        One row per valid fix, with the matched point's road and km and the distance to it.
    """
    inputs = Inputs(spark, settings)
    fixes = inputs.fixes().select("log_seq", "vehicle_id", "lat", "lon")
    matched = roads.match_to_roads(fixes, inputs.table("road_routes"), how="left")
    return matched.select("log_seq", "vehicle_id", "road", "km", "distance_km")


@job
def road_speed_profile(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute the median speed and speeding count for each 10 km road section.

    The exact median is computed from ranks, so a high-volume section is never held in memory.

    Returns:
        One row per road and section with at least one speed measurement.
    """
    inputs = Inputs(spark, settings)
    section_keys = ["road", "section_no"]
    fix_cols = ["log_seq", "vehicle_id", "speed_kmh"]
    speeds = stage(
        moves_with_speed(inputs.fixes()).rows.select(*fix_cols, "lat", "lon")
    )
    matched = roads.match_to_roads(speeds, inputs.table("road_routes"))
    section_no = F.floor(F.col("km") / SECTION_KM).alias("section_no")
    section_speeds = stage(matched.select(*fix_cols, "road", section_no))
    ranked = (
        Series.of(section_speeds, section_keys, ["speed_kmh", "log_seq"])
        .running(from_slowest=(F.sum, F.lit(1)))
        .remaining(from_fastest=(F.sum, F.lit(1)))
    )
    is_median_row = F.abs(F.col("from_slowest") - F.col("from_fastest")) <= 1
    return ranked.rows.groupBy(*section_keys).agg(
        F.count("*").alias("fixes"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_if(is_speeding(inputs.settings.limits)).alias("speeding"),
        F.avg(F.when(is_median_row, F.col("speed_kmh"))).alias("median_kmh"),
    )


@job
def vehicle_road_eta(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Estimate the travel time from each vehicle's latest fix to both ends of its road.

    Returns:
        One row per vehicle whose latest fix matches a road. The latest speed is clamped to
        75..145 km/h and defaults to 110 if missing.
    """
    inputs = Inputs(spark, settings)
    last_two = get_top_n_per_key(
        inputs.fixes(), ["vehicle_id"], [F.desc("ts"), F.desc("log_seq")], 2
    )
    clamped_speed = clamp(F.coalesce("speed_kmh", F.lit(USUAL_KMH)), SLOW_KMH, FAST_KMH)
    recent_fixes = compute_moves(stage(last_two)).rows.select(
        "vehicle_id", "log_seq", "ts", "lat", "lon", clamped_speed.alias("speed_kmh")
    )
    latest_fixes = get_latest_per_key(recent_fixes, ["vehicle_id"], ["ts", "log_seq"])
    return roads.match_to_roads(latest_fixes, inputs.table("road_routes")).select(
        "vehicle_id",
        "ts",
        "road",
        "km",
        "speed_kmh",
        roads.driving_seconds(F.col("km") - F.col("first_km"), "speed_kmh").alias(
            "to_start_s"
        ),
        roads.driving_seconds(F.col("last_km") - F.col("km"), "speed_kmh").alias(
            "to_end_s"
        ),
    )


@job
def road_shortest_distances(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute shortest-path distances from each road's start to the roads within an hour's drive.

    The path search only uses junctions, which are a small fraction of all road points.

    Returns:
        One row per pair of roads, with the distance in metres from the first point of one to the
        nearest point of the other.
    """
    junctions = _stage_junctions(Inputs(spark, settings))
    starts = _road_start_nodes(junctions)
    edges = roads.build_junction_edges(junctions, HOUR_OF_DRIVING_M)
    group_id = F.monotonically_increasing_id().alias("group")
    road_groups = stage(starts.select("road").distinct().select("road", group_id))
    return (
        distances_to_groups(
            edges, starts, junctions.join(road_groups, "road"), HOUR_OF_DRIVING_M
        )
        .join(road_groups.withColumnRenamed("road", "to_road"), "group")
        .join(starts.withColumnRenamed("road", "from_road"), "source")
        .where(F.col("from_road") != F.col("to_road"))
        .select("from_road", "to_road", F.col("distance").alias("distance_m"))
    )


@job
def road_network_islands(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Find the connected components of the road network, to help detect missing junctions.

    Each component (``island``) is labelled with its lexicographically smallest road name.

    Returns:
        One row per road with a valid point, with its island and that island's road count.
    """
    junctions = _stage_junctions(Inputs(spark, settings))
    starts = _road_start_nodes(junctions)
    # An edge from each junction to its road's start node connects them all without pairwise edges.
    edges = junctions.join(starts, "road").withColumnsRenamed(
        {"source": "a", "node": "b"}
    )
    members = stage(
        starts.join(connected_components(edges), F.col("source") == F.col("node"))
    )
    components = members.groupBy("component").agg(
        F.min("road").alias("island"), F.count("*").alias("island_roads")
    )
    return members.join(stage(components), "component").select(
        "road", "island", "island_roads"
    )


@job
def track_map_matching(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Map-match each trip to a connected road path, including junctions and detours.

    GPS spikes are excluded. The paths are persisted to a table.

    Returns:
        One row per contiguous part of a trip on a single road or off-road, numbered
        chronologically per vehicle by ``step_no``.
    """
    run = Run(spark, settings, "track_map_matching")
    paths = map_matching.match_tracks(
        run.inputs.fixes(), run.inputs.spread("road_routes")
    )
    return run.snapshot("paths").replace(paths)


def _stage_junctions(inputs: Inputs) -> DataFrame:
    return stage(roads.find_junctions(roads.road_points(inputs.spread("road_routes"))))


def _road_start_nodes(junctions: DataFrame) -> DataFrame:
    return junctions.where(F.col("point_no") == 1).select(
        "road", F.col("node").alias("source")
    )


def _read_route_files(run: Run) -> DataFrame:
    """Parse the road files, report the unreadable ones and return the roads from the rest."""
    parsed = stage(road_files.parse_files(run.inputs.spread("road_files")))
    unreadable = run.snapshot("unreadable_files").replace(road_files.unreadable(parsed))
    run.report(unreadable_files=unreadable.count())
    return road_files.explode_roads(parsed)
