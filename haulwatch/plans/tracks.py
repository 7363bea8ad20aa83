"""Reporting jobs for vehicle GPS tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import MINUTE_MS, event_date
from haulwatch.operators import tracks
from haulwatch.operators.alerts import enrich
from haulwatch.operators.speed import POSITION_ERROR_KM, moves_with_speed
from haulwatch.operators.stays import detect_stays
from haulwatch.operators.thinning import simplify
from haulwatch.settings import Settings
from haulwatch.sources.inputs import Inputs

MIN_STOP_MS = 3 * MINUTE_MS
PERCENTILES = (50, 85, 99)
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


@job
def trip_summary(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Sessionise tracks into trips, splitting on gaps of more than ten minutes.

    Returns:
        One row per vehicle and trip, with its start, end, fix count and distance. Physically
        implausible jumps are excluded from ``km``.
    """
    return tracks.trips(Inputs(spark, settings).fixes())


@job
def vehicle_daily_usage(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute each vehicle's daily distance, moving time, idle time and cumulative distance.

    Returns:
        One row per vehicle and date with trip activity. Time below 5 km/h counts as idle.
    """
    return tracks.compute_daily_usage(Inputs(spark, settings).fixes())


@job
def vehicle_stops(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Detect stops where a vehicle stayed within 100 metres for at least three minutes.

    Returns:
        One row per stop, with its duration and the location of its first fix.
    """
    return detect_stays(Inputs(spark, settings).fixes(), POSITION_ERROR_KM, MIN_STOP_MS)


@job
def speeding_episodes(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Group consecutive speed alerts into episodes with a start time, end time and peak speed.

    Returns:
        One row per episode. An episode ends at a speed within the limit or a gap of more than ten
        minutes.
    """
    inputs = Inputs(spark, settings)
    return tracks.detect_speeding_episodes(
        inputs.fixes(), inputs.settings.limits.speed_kmh
    )


@job
def gps_spikes(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Detect isolated GPS outliers, each of which causes two false speed alerts.

    Returns:
        One row per fix that is implausibly far from both the previous and the next fix, while the
        move between those two is plausible.
    """
    spikes = tracks.flag_spikes(Inputs(spark, settings).fixes()).rows.where("is_spike")
    return spikes.select(
        "log_seq", "vehicle_id", "ts", "lat", "lon", F.col("km").alias("jump_km")
    )


@job
def track_resample(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Resample tracks to whole minutes, for replay and point-in-time comparison of vehicles.

    Returns:
        One row per vehicle and minute within a trip, flagged as ``interpolated`` unless a fix has
        that exact timestamp.
    """
    return tracks.resample(Inputs(spark, settings).fixes())


@job
def track_simplify(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Simplify tracks for storage and display, with a position error of at most 100 metres.

    Returns:
        The retained fixes, unmodified, including the first and last fix of every trip.
    """
    return simplify(Inputs(spark, settings).fixes(), POSITION_ERROR_KM)


@job
def speed_percentiles_approx(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Estimate daily speed percentiles for each brand using mergeable sketches.

    Returns:
        One row per brand and date, with the exact count of speed measurements and their
        approximate 50th, 85th and 99th percentiles.
    """
    inputs = Inputs(spark, settings)
    speeds = moves_with_speed(inputs.fixes()).rows.select(
        "vehicle_id", event_date("ts").alias("speed_date"), "speed_kmh"
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("speed_kmh", quantiles, PERCENTILE_ACCURACY)
    return (
        enrich(speeds, inputs.description())
        .groupBy("vehicle_brand", "speed_date")
        .agg(
            F.count("*").alias("speeds"),
            *(
                estimates[i].alias(f"p{percentile}_kmh")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )
