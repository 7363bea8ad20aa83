"""Row validation for the position feed (GPS fixes) and the engine feed (sensor readings)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_true
from haulwatch.functions.clock import is_valid_ts
from haulwatch.functions.geo import is_valid_coordinate

POSITION_FEED = "vehicle_location"
ENGINE_FEED = "vehicle_info"
# Rated range of each engine sensor, as (inclusive lower bound, exclusive upper bound).
DECLARED_RANGES = {"engine_temperature": (80, 250), "average_rpm": (1500, 9000)}

QUARANTINE_SCHEMA = (
    "feed string, log_seq bigint, reason string, vehicle_id bigint, ts bigint, lat double, "
    "lon double, engine_temperature int, average_rpm int, arrived_at timestamp"
)


def flatten(locations: DataFrame) -> DataFrame:
    """Flatten the position feed's ``location`` struct into ``lat`` and ``lon`` columns."""
    return locations.select("*", "location.lat", "location.lon").drop("location")


def location() -> Column:
    """Build the ``location`` struct from ``lat`` and ``lon``, or null if both are null."""
    return F.when(F.coalesce("lat", "lon").isNotNull(), F.struct("lat", "lon")).alias(
        "location"
    )


def valid_fixes(df: DataFrame) -> DataFrame:
    """Return flattened position rows with a vehicle ID, a valid timestamp and valid coordinates."""
    is_valid = (
        F.isnotnull("vehicle_id")
        & is_valid_ts("ts")
        & is_valid_coordinate("lat", "lon")
    )
    return df.where(is_valid).select(
        "log_seq", "vehicle_id", "ts", "lat", "lon", "arrived_at"
    )


def valid_readings(df: DataFrame) -> DataFrame:
    """Return engine rows with a vehicle ID and a valid timestamp. Their metrics may be null."""
    return df.where(F.isnotnull("vehicle_id") & is_valid_ts("ts")).select(
        "log_seq", "vehicle_id", "ts", "engine_temperature", "average_rpm", "arrived_at"
    )


def in_declared_range(metric_col: str) -> Column:
    """Return whether an engine metric is in its declared range. Other values are fault codes."""
    low, high = DECLARED_RANGES[metric_col]
    return (F.col(metric_col) >= low) & (F.col(metric_col) < high)


def in_range_readings(df: DataFrame) -> DataFrame:
    """Return engine rows with a vehicle ID and both metrics within their declared ranges."""
    in_range = in_declared_range("engine_temperature") & in_declared_range(
        "average_rpm"
    )
    return df.where(F.isnotnull("vehicle_id") & in_range)


def both_feeds(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Union the two feeds (batch or streaming), tagging each row with its source ``feed``."""
    position_df = flatten(locations).withColumn("feed", F.lit(POSITION_FEED))
    engine_df = readings.withColumn("feed", F.lit(ENGINE_FEED))
    return position_df.unionByName(engine_df, allowMissingColumns=True)


def split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the combined feed into valid fixes and valid readings."""
    return (
        valid_fixes(df.where(F.col("feed") == POSITION_FEED)),
        valid_readings(df.where(F.col("feed") == ENGINE_FEED)),
    )


def rejection_reason() -> Column:
    """Return the reason a row of the combined feed is invalid, or null if it is valid."""
    has_bad_location = (F.col("feed") == POSITION_FEED) & ~is_true(
        is_valid_coordinate("lat", "lon")
    )
    return (
        F.when(F.isnull("vehicle_id"), "no_vehicle")
        .when(~is_true(is_valid_ts("ts")), "bad_ts")
        .when(has_bad_location, "bad_location")
    )


def invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows of the combined feed to quarantine, each with its rejection ``reason``."""
    return df.withColumn("reason", rejection_reason()).where(F.isnotnull("reason"))
