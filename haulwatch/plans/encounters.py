"""Vehicle proximity reports, using each vehicle's first GPS fix per minute as its position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import floor_div
from haulwatch.functions.clock import MINUTE_MS
from haulwatch.operators.alerts import is_overheating
from haulwatch.operators.graph import to_directed_edges, connected_components
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.proximity import Neighbourhood
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sources.inputs import Inputs

ENCOUNTER_RADIUS_KM = 0.3
MIN_CONVOY_MINUTES = 5
NEAREST_VEHICLE_RADIUS_KM = 50
MAX_NEAREST_VEHICLES = 3


@job
def vehicle_encounters(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Find the pairs of vehicles that were within 300 metres of each other in the same minute.

    Returns:
        One row per pair, lower id first, with the number of shared minutes and the timestamps of
        the first and last.
    """
    positions = _places(Inputs(spark, settings))
    is_canonical_pair = F.col("vehicle_id") < F.col("other_id")
    return (
        Neighbourhood(
            ENCOUNTER_RADIUS_KM, on=["minute_ts"], condition=is_canonical_pair
        )
        .pairs(positions, _as_targets(positions))
        .groupBy(
            F.col("vehicle_id").alias("vehicle_a"), F.col("other_id").alias("vehicle_b")
        )
        .agg(
            F.count("*").alias("shared_minutes"),
            F.min("minute_ts").alias("first_minute_ts"),
            F.max("minute_ts").alias("last_minute_ts"),
        )
    )


@job
def convoy_groups(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Find the connected components of vehicle pairs that spent at least five minutes together.

    Returns:
        One row per vehicle with a partner: its group id (the lowest vehicle id in the group), the
        group size, and its number of direct partners.
    """
    edges = stage(
        vehicle_encounters(spark, settings)
        .where(F.col("shared_minutes") >= MIN_CONVOY_MINUTES)
        .select(F.col("vehicle_a").alias("a"), F.col("vehicle_b").alias("b"))
    )
    degrees = (
        to_directed_edges(edges).groupBy("node").agg(F.count("*").alias("partners"))
    )
    return (
        connected_components(edges)
        .join(degrees, "node")
        .select(
            F.col("node").alias("vehicle_id"),
            F.col("component").alias("group_id"),
            F.col("size").alias("group_size"),
            "partners",
        )
    )


@job
def overheat_nearest_vehicles(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """List, for each overheating reading, the three nearest vehicles within 50 km that could help.

    Readings are deduplicated by vehicle and minute before the nearest-neighbour search.

    Returns:
        One row per reading and nearby vehicle, ranked by distance. A reading is omitted if its
        vehicle sent no fix in that minute.
    """
    inputs = Inputs(spark, settings)
    join_keys = ["vehicle_id", "minute_ts"]
    positions = _places(inputs)
    overheat_readings = (
        inputs.readings()
        .where(is_overheating(inputs.settings.limits))
        .select("log_seq", "vehicle_id", _minute_bucket())
    )
    probes = stage(
        positions.join(
            overheat_readings.select(*join_keys).distinct(), join_keys, "semi"
        )
    )
    not_self = F.col("vehicle_id") != F.col("other_id")
    nearest = Neighbourhood(
        NEAREST_VEHICLE_RADIUS_KM, on=["minute_ts"], condition=not_self
    ).nearest(
        probes,
        _as_targets(positions),
        probe_key=join_keys,
        ties=["other_id"],
        count=MAX_NEAREST_VEHICLES,
    )
    return lookup_join(
        overheat_readings, stage(nearest), join_keys, ["log_seq"], "inner"
    ).select(
        "log_seq",
        F.col("rank").alias("helper_no"),
        "vehicle_id",
        F.col("other_id").alias("helper_id"),
        "distance_km",
    )


def _minute_bucket() -> Column:
    return (floor_div("ts", MINUTE_MS) * MINUTE_MS).alias("minute_ts")


def _places(inputs: Inputs) -> DataFrame:
    first_position = F.min_by(F.struct("lat", "lon"), F.struct("ts", "log_seq")).alias(
        "place"
    )
    positions = (
        inputs.fixes().groupBy("vehicle_id", _minute_bucket()).agg(first_position)
    )
    return stage(positions.select("vehicle_id", "minute_ts", "place.*"))


def _as_targets(positions: DataFrame) -> DataFrame:
    return positions.withColumnsRenamed(
        {"vehicle_id": "other_id", "lat": "to_lat", "lon": "to_lon"}
    )
