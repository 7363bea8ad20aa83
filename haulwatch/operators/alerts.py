"""Generate alerts, select the latest per vehicle and enrich them with vehicle attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions.clock import is_valid_ts
from haulwatch.operators.keyed import get_latest_per_key
from haulwatch.operators.lookup import is_broadcastable, lookup_join
from haulwatch.schemas import ATTRIBUTES
from haulwatch.settings import AlertLimits
from haulwatch.sinks.scratch import stage

# Consumers of the alert topics depend on these alert type values.
SPEEDING = "EXCESSIVE_SPEED"
OVERHEATING = "ENGINE_OVERHEAT"
OVER_REVVING = "EXCESSIVE_RPM"

ALERT_COLUMNS = ("log_seq", "vehicle_id", "alert_type", "alert_value", "ts")


def is_speeding(limits: AlertLimits) -> Column:
    """Return whether the speed exceeds its limit, or null if the speed is null."""
    return F.col("speed_kmh") > limits.speed_kmh


def is_overheating(limits: AlertLimits) -> Column:
    """Return whether the temperature exceeds its limit, or null if the temperature is null."""
    return F.col("engine_temperature") > limits.engine_temperature


def is_over_revving(limits: AlertLimits) -> Column:
    """Return whether the average RPM exceeds its limit, or null if the RPM is null."""
    return F.col("average_rpm") > limits.average_rpm


def as_speed_alerts(speeds: DataFrame) -> DataFrame:
    """Add ``alert_type`` and ``alert_value`` to every speed row, without applying the limit."""
    return speeds.withColumns(
        {"alert_type": F.lit(SPEEDING), "alert_value": F.col("speed_kmh").cast("int")}
    )


def speed_alerts(speeds: DataFrame, limits: AlertLimits) -> DataFrame:
    """Return one alert per speed above the limit, with the speed truncated to an integer."""
    return as_speed_alerts(speeds.where(is_speeding(limits))).select(*ALERT_COLUMNS)


def sensor_alerts(readings: DataFrame, limits: AlertLimits) -> DataFrame:
    """Return up to two alerts per reading in a single scan. Supports streaming DataFrames."""

    def build_candidate(alert_type: str, metric_col: str, is_raised: Column) -> Column:
        return F.struct(
            F.lit(alert_type).alias("alert_type"),
            F.col(metric_col).alias("alert_value"),
            is_raised.alias("raised"),
        )

    overheating = is_overheating(limits)
    over_revving = is_over_revving(limits)
    candidates = F.array(
        build_candidate(OVERHEATING, "engine_temperature", overheating),
        build_candidate(OVER_REVVING, "average_rpm", over_revving),
    )
    return (
        readings.where(overheating | over_revving)
        .select("log_seq", "vehicle_id", "ts", F.inline(candidates))
        .where("raised")
        .select(*ALERT_COLUMNS)
    )


def all_alerts(
    speeds: DataFrame, readings: DataFrame, limits: AlertLimits
) -> DataFrame:
    """Return the union of the speed, temperature and RPM alerts."""
    return speed_alerts(speeds, limits).unionByName(sensor_alerts(readings, limits))


def current_alerts(alerts: DataFrame) -> DataFrame:
    """Return each vehicle's latest alert, breaking ties by type, value and ``log_seq``."""
    return get_latest_per_key(
        alerts, ["vehicle_id"], ["ts", "alert_type", "alert_value", "log_seq"]
    )


def enrich(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add brand, driver and plate, which are null for vehicles missing from the dimension.

    The dimension grows with the fleet, so it is broadcast only while it is small enough. Beyond
    that, high-volume vehicles are salted to spread their rows across tasks.
    """
    attributes = dimension.select("vehicle_id", *ATTRIBUTES)
    if not is_broadcastable(attributes):
        df = stage(df)
    return lookup_join(df, attributes, "vehicle_id", df.columns).select(
        *df.columns, *ATTRIBUTES
    )


def flatten_alert_log(alert_log: DataFrame) -> DataFrame:
    """Flatten the keyed alert log's ``alert`` struct and flag tombstones as ``deleted``."""
    return alert_log.select("*", "alert.*", F.isnull("alert").alias("deleted")).drop(
        "alert"
    )


def timed_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the flattened alert log entries that have an alert type and a valid timestamp."""
    return flatten_alert_log(alert_log).where(
        F.isnotnull("alert_type") & is_valid_ts("ts")
    )
