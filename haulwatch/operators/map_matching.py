"""Map matching: infer the roads that each trip followed from its GPS fixes.

Most fixes have only one candidate road, so tracks are first collapsed into runs. Transitions
between the candidates of consecutive runs come from joins with the road network, and the Viterbi
algorithm picks the most likely sequence. A run with one candidate determines the path up to that
point, so each sequence of ambiguous runs is decoded independently.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import clamp, is_true
from haulwatch.functions.geo import KM_PER_DEGREE, degrees_east, haversine_km
from haulwatch.kernels.runs import fold_into_runs
from haulwatch.kernels.slices import MAX_ROWS_IN_MEMORY
from haulwatch.kernels.viterbi import BREAK_KM, choose_roads
from haulwatch.operators import roads
from haulwatch.operators.graph import shortest_distances
from haulwatch.operators.proximity import Neighbourhood
from haulwatch.operators.series import Series
from haulwatch.operators.speed import (
    MAX_PLAUSIBLE_SPEED_KMH,
    TRIP_GAP_MS,
    by_vehicle_time,
)
from haulwatch.operators.tracks import flag_spikes
from haulwatch.sinks.scratch import stage

# Snapping tolerance: a fix further than this from every road is treated as a detour.
SNAP_KM = 0.1
PIECE_KM = 1.0
METRES_PER_MS = MAX_PLAUSIBLE_SPEED_KMH / 3600

FIX_COLUMNS = ["log_seq", "vehicle_id", "ts", "lat", "lon"]
RUN_OPTION = (
    "vehicle_id bigint, run_seq bigint, fixes bigint, road string, offset_km double, "
    "start_ts bigint, start_lat double, start_lon double, start_point_no int, start_km double, "
    "end_ts bigint, end_lat double, end_lon double, end_point_no int, end_km double"
)
CHOICE = "run_seq bigint, choice int, turn int"


def match_tracks(fixes: DataFrame, routes: DataFrame) -> DataFrame:
    """Drop GPS spikes and split each trip into consecutive sections, each on one road or off-road.

    ``entered_by`` is ``start``, ``junction``, ``detour`` (left the road network) or ``rejoin``
    (reached a road by a route that is not in the network). Every road within ``SNAP_KM`` of a fix
    is a candidate. A road traversed between two fixes has zero ``fixes`` and takes the timestamp
    of the later fix.
    """
    points = stage(roads.road_points(routes))
    clean_fixes = stage(
        flag_spikes(fixes).rows.where(~F.col("is_spike")).select(*FIX_COLUMNS)
    )
    runs = stage(
        _with_previous_run(
            stage(_build_runs(stage(_find_candidates(clean_fixes, points))))
        )
    )
    return _merge_runs(
        stage(_choose_most_likely_roads(runs, stage(_find_transitions(runs, points))))
    )


def _to_ordered_series(runs: DataFrame) -> Series:
    return Series.of(runs, ["vehicle_id"], ["start_ts", "run_seq"])


def _pieces(points: DataFrame) -> DataFrame:
    """Split road segments into straight pieces of bounded length, each located by its midpoint."""
    # A straight-line distance far above the recorded segment length indicates a misplaced point.
    is_plausible = F.col("direct_km") <= 1.5 * F.col("dist_km") + SNAP_KM
    num_pieces = F.greatest(F.ceil(F.col("direct_km") / PIECE_KM), F.lit(1))
    step_sizes = {
        "step_lat": (F.col("lat") - F.col("previous.lat")) / num_pieces,
        "step_lon": degrees_east("previous.lon", "lon") / num_pieces,
        "step_km": F.col("dist_km") / num_pieces,
    }
    steps_to_midpoint = F.col("part") - 0.5
    midpoint_cols = (
        (F.col(f"previous.{name}") + steps_to_midpoint * F.col(f"step_{name}")).alias(
            f"to_{name}"
        )
        for name in ("lat", "lon", "km")
    )
    return (
        roads.build_segments(points)
        .where(is_plausible)
        .withColumns(step_sizes)
        .withColumn("part", F.explode(F.sequence(F.lit(1), num_pieces)))
        .select("road", "point_no", *step_sizes, *midpoint_cols)
    )


def _find_candidates(fixes: DataFrame, points: DataFrame) -> DataFrame:
    """Project each fix onto every nearby road piece, using a local planar approximation."""

    def to_local_xy(delta_lat: Column, delta_lon: Column) -> tuple[Column, Column]:
        return delta_lon * F.col("km_per_lon"), delta_lat * KM_PER_DEGREE

    x, y = to_local_xy(F.col("lat") - F.col("to_lat"), degrees_east("to_lon", "lon"))
    dx, dy = to_local_xy(F.col("step_lat"), F.col("step_lon"))
    fraction = clamp(
        F.zeroifnull(F.try_divide(x * dx + y * dy, dx * dx + dy * dy)), -0.5, 0.5
    )
    offset = F.sqrt((x - fraction * dx) ** 2 + (y - fraction * dy) ** 2)
    pieces = _pieces(points).withColumn(
        "km_per_lon", F.cos(F.radians("to_lat")) * KM_PER_DEGREE
    )
    neighbourhood = Neighbourhood(PIECE_KM / 2 + SNAP_KM, condition=offset <= SNAP_KM)
    return neighbourhood.pairs(fixes, stage(pieces), "left").select(
        *FIX_COLUMNS,
        "road",
        "point_no",
        (F.col("to_km") + fraction * F.col("step_km")).alias("km"),
        offset.alias("offset_km"),
    )


def _build_runs(candidates: DataFrame) -> DataFrame:
    """Collapse fixes into one row per run, with the run's candidate roads in ``options``."""
    fold = partial(fold_into_runs, gap_ms=TRIP_GAP_MS)
    run_candidates = by_vehicle_time(candidates).map_slices(
        fold, candidates.columns, RUN_OPTION, MAX_ROWS_IN_MEMORY
    )
    option_cols = [
        "offset_km",
        "road",
        "start_point_no",
        "start_km",
        "end_point_no",
        "end_km",
    ]
    options = F.sort_array(F.collect_list(F.struct(*option_cols)))
    return run_candidates.groupBy(*run_candidates.drop(*option_cols).columns).agg(
        options.alias("options")
    )


def _with_previous_run(runs: DataFrame) -> DataFrame:
    """Add the previous run's candidates as ``origins``, and the time and distance from its end."""
    return (
        _to_ordered_series(runs)
        .lag(
            prev_ts="end_ts", prev_lat="end_lat", prev_lon="end_lon", origins="options"
        )
        .assign(
            opens_trip=~is_true(F.col("start_ts") - F.col("prev_ts") <= TRIP_GAP_MS),
            elapsed_ms=F.col("start_ts") - F.col("prev_ts"),
            straight_km=haversine_km("prev_lat", "prev_lon", "start_lat", "start_lon"),
        )
        .rows
    )


def _find_transitions(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Find transitions into each run whose route length is close to the straight-line distance."""
    pair_cols = ["run_seq", "origin", "goal", "straight_km"]
    pairs = (
        runs.where(~F.col("opens_trip"))
        .select("*", F.posexplode("origins").alias("origin", "left"))
        .select("*", F.posexplode("options").alias("goal", "reached"))
        .select(*pair_cols, "elapsed_ms", "left", "reached")
    )
    is_same_road = F.col("left.road") == F.col("reached.road")
    same_road_routes = pairs.where(is_same_road).select(
        *pair_cols,
        F.abs(F.col("reached.start_km") - F.col("left.end_km")).alias("route_km"),
    )
    network_routes = _compute_route_distances(
        pairs.where(~is_same_road), points
    ).select(*pair_cols, "route_km", "via")
    mismatch = F.abs(F.min("route_km") - F.col("straight_km"))
    transition = F.struct("origin", "goal", "mismatch_km", "via")
    return (
        same_road_routes.unionByName(network_routes, allowMissingColumns=True)
        .groupBy(*pair_cols)
        .agg(
            mismatch.alias("mismatch_km"),
            F.min(F.struct("route_km", "via")).via.alias("via"),
        )
        .where(F.col("mismatch_km") < BREAK_KM)
        .groupBy("run_seq")
        .agg(F.sort_array(F.collect_list(transition)).alias("turns"))
    )


def _compute_route_distances(transitions: DataFrame, points: DataFrame) -> DataFrame:
    """Compute ``route_km`` for each transition between two roads, via either exit of each road.

    The search from an exit stops once a route is long enough to count as a break in the match, or
    too long to drive in the elapsed time.
    """
    junctions = stage(roads.find_junctions(points))
    # Adjacent segments share exits, so millions of rows compress into files small enough for Spark
    # to broadcast, then take gigabytes in every task. A sort-merge join partitions them and can
    # spill to disk.
    exits = stage(roads.find_adjacent_junctions(points, junctions)).hint("merge")

    def join_exits(df: DataFrame, side: str, endpoint: str, node_col: str) -> DataFrame:
        segment_key = {
            "road": F.col(f"{side}.road"),
            "point_no": F.col(f"{side}.{endpoint}_point_no"),
        }
        km_to_exit = F.abs(F.col(f"{side}.{endpoint}_km") - F.col("exit_km"))
        joined = df.withColumns(segment_key).join(exits, list(segment_key))
        return joined.select(
            *df.columns, F.col("exit").alias(node_col), km_to_exit.alias(f"{side}_km")
        )

    exit_pairs = stage(
        join_exits(
            join_exits(transitions, "left", "end", "source"), "reached", "start", "node"
        )
    )
    slack_m = BREAK_KM * 1000
    limit = (
        F.least(F.col("straight_km") * 1000, F.col("elapsed_ms") * METRES_PER_MS)
        + slack_m
    )
    max_length_m = round(TRIP_GAP_MS * METRES_PER_MS + slack_m)
    edges = stage(roads.build_junction_edges(junctions, max_length_m, with_legs=True))
    distances = shortest_distances(edges, exit_pairs, limit)
    route_km = F.col("left_km") + F.col("distance") / 1000 + F.col("reached_km")
    return exit_pairs.join(distances, ["source", "node"]).withColumn(
        "route_km", route_km
    )


def _choose_most_likely_roads(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Match each run to its most likely road, preceded by one ``leg`` per section driven to it."""
    prev_is_ambiguous = ~F.col("opens_trip") & (F.size("origins") > 1)
    needs_decoding = prev_is_ambiguous | (F.size("options") > 1)
    runs = runs.join(turns, "run_seq", "left")
    numbered = _to_ordered_series(runs.where(needs_decoding)).running(
        doubt=(F.sum, (~prev_is_ambiguous).cast("int"))
    )
    decoded = (
        Series(numbered.rows, ("vehicle_id", "doubt"), numbered.order)
        .assign(
            offsets=F.col("options.offset_km"),
            turns=F.transform("turns", lambda turn: turn.dropFields("via")),
        )
        .map_slices(choose_roads, ["run_seq", "offsets", "turns"], CHOICE)
    )
    best_candidate = F.get("options", F.zeroifnull("choice"))
    best_transition = F.get("turns", F.zeroifnull("turn"))
    # Consecutive unambiguous runs on the same road are one run that was split at a slice boundary.
    is_continuation = ~needs_decoding & is_true(
        F.get("origins", 0).road == best_candidate.road
    )
    run_leg = F.struct(
        *(best_candidate[name].alias(name) for name in ("road", "start_km", "end_km"))
    )
    legs = F.concat(F.coalesce(best_transition.via, F.array()), F.array(run_leg))
    is_run_leg = F.col("leg") == F.size("legs") - 1
    return (
        runs.join(decoded, "run_seq", "left")
        .withColumns(
            {"legs": legs, "connected": best_transition.isNotNull() | is_continuation}
        )
        .select("*", F.posexplode("legs").alias("leg", "driven"))
        .select(
            *(
                "vehicle_id",
                "run_seq",
                "leg",
                "start_ts",
                "opens_trip",
                "connected",
                "driven.*",
            ),
            F.when(is_run_leg, F.col("end_ts"))
            .otherwise(F.col("start_ts"))
            .alias("end_ts"),
            F.when(is_run_leg, F.col("fixes")).otherwise(0).alias("fixes"),
        )
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge connected runs on the same road into sections, and number the trips and sections."""
    entered_by = (
        F.when(F.col("opens_trip"), "start")
        .when(F.isnull("road"), F.when(F.isnotnull("prev_road"), "detour"))
        .when(~F.col("connected"), "rejoin")
        .when(F.col("road") != F.col("prev_road"), "junction")
    )
    numbered = (
        Series.of(runs, ["vehicle_id"], ["start_ts", "run_seq", "leg"])
        .lag(prev_road="road")
        .assign(entered_by=entered_by)
        .running(
            trip_no=(F.sum, F.col("opens_trip").cast("int")),
            step_no=(F.sum, F.isnotnull("entered_by").cast("int")),
        )
    )
    # Prefer legs with fixes, so a section that has any spans from its first fix to its last.
    start_order = F.struct(F.col("fixes") == 0, *numbered.order)
    end_order = F.struct(F.col("fixes") > 0, *numbered.order)
    return numbered.rows.groupBy("vehicle_id", "trip_no", "step_no", "road").agg(
        F.max("entered_by").alias("entered_by"),
        F.min_by("start_km", start_order).alias("from_km"),
        F.max_by("end_km", end_order).alias("to_km"),
        F.min_by("start_ts", start_order).alias("start_ts"),
        F.max_by("end_ts", end_order).alias("end_ts"),
        F.sum("fixes").alias("fixes"),
    )
