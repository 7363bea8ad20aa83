"""Maintenance jobs and reports for the keyed alert log.

Each message overwrites its vehicle's previous alert, regardless of type. A message with a null
alert is a tombstone that deletes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import (
    MICROS_PER_MS,
    MINUTE_MS,
    SECOND_MS,
    event_date,
    week_start,
)
from haulwatch.operators.alerts import enrich, flatten_alert_log, timed_alerts
from haulwatch.operators.keyed import get_latest_per_key, require_key
from haulwatch.operators.series import Series
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sources.inputs import Inputs

TOP_DRIVERS = 10


@job
def alert_log_compaction(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compact the alert log to the latest message per vehicle, retaining tombstones.

    Returns:
        One row per vehicle, with its latest message and the number of messages it ``superseded``.
    """
    run = Run(spark, settings, "alert_log_compaction")
    log = run.inputs.table("alert_log")
    compacted = run.snapshot("alert_log").replace(
        get_latest_per_key(log, ["vehicle_id"], ["log_seq"]),
        verify=lambda df: require_key(df, "vehicle_id"),
    )
    superseded_counts = log.groupBy("vehicle_id").agg(
        (F.count("*") - 1).alias("superseded")
    )
    return (
        flatten_alert_log(compacted)
        .join(superseded_counts, "vehicle_id")
        .select(
            "vehicle_id",
            "log_seq",
            "deleted",
            "alert_type",
            "alert_value",
            "ts",
            "superseded",
        )
    )


@job
def alert_changelog(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Convert the log to a changelog of inserts, updates and deletes with old and new values.

    Consumers that maintain aggregates need the old value to retract it. No-op messages are
    dropped.

    Returns:
        One row per change, with its ``change_type`` and the alert before and after it.
    """
    old, new = F.col("previous"), F.col("alert")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    fields = {"type": "alert_type", "value": "alert_value", "ts": "ts"}
    return (
        _in_log_order(Inputs(spark, settings).table("alert_log"))
        .lag(previous="alert")
        .rows.where(~old.eqNullSafe(new))
        .select(
            "log_seq",
            "vehicle_id",
            change_type.alias("change_type"),
            *(old[field].alias(f"old_{name}") for name, field in fields.items()),
            *(new[field].alias(f"new_{name}") for name, field in fields.items()),
        )
    )


@job
def alert_replacement_audit(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Report how often and how soon alerts overwrite each other when keyed only by vehicle.

    Returns:
        One row per pair of old and new type, with counts of all replacements, replacements within
        a second and within a minute, and affected vehicles.
    """

    def count_replaced_within(ms: int) -> Column:
        elapsed_us = F.unix_micros("arrived_at") - F.unix_micros("shown_at")
        return F.count_if(elapsed_us <= ms * MICROS_PER_MS)

    return (
        _in_log_order(flatten_alert_log(Inputs(spark, settings).table("alert_log")))
        .lag(old_type="alert_type", shown_at="arrived_at")
        .rows.dropna(subset=["old_type", "alert_type"])
        .groupBy("old_type", F.col("alert_type").alias("new_type"))
        .agg(
            F.count("*").alias("replacements"),
            count_replaced_within(SECOND_MS).alias("within_second"),
            count_replaced_within(MINUTE_MS).alias("within_minute"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )


@job
def alert_brand_rollup(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count alerts and distinct vehicles by brand, type and date, with subtotals.

    ``depth`` is the number of grouping columns. It distinguishes a subtotal from an unknown brand.

    Returns:
        One row per group at each depth. Duplicate alerts are counted once.
    """
    inputs = Inputs(spark, settings)
    levels = ("vehicle_brand", "alert_type", "alert_date")
    depth = len(levels) - sum(F.grouping(level).cast("int") for level in levels)
    return (
        enrich(
            _count_alerts_per_vehicle(inputs, event_date("ts").alias("alert_date")),
            inputs.description(),
        )
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("alerts").alias("alerts"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .select("depth", *levels, "alerts", "vehicles")
    )


@job
def top_alerting_drivers(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Rank the top ten drivers by alert count for each week and alert type.

    Returns:
        One row per week, type and rank (``place``). Weeks start on Monday, ties are broken by
        driver name, and vehicles without a description are excluded.
    """
    inputs = Inputs(spark, settings)
    partition_columns = ["week_start", "alert_type"]
    rank_window = Window.partitionBy(*partition_columns).orderBy(
        F.desc("alerts"), "driver_name"
    )
    return (
        _count_alerts_per_vehicle(
            inputs, week_start(event_date("ts")).alias("week_start")
        )
        .join(inputs.description(), "vehicle_id")
        .groupBy(*partition_columns, "driver_name")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("vehicles"),
            F.max("max_value").alias("max_value"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= TOP_DRIVERS)
        .select(
            *partition_columns,
            "place",
            "driver_name",
            "alerts",
            "vehicles",
            "max_value",
        )
    )


def _in_log_order(log: DataFrame) -> Series:
    return Series.of(log, ["vehicle_id"], ["log_seq"])


def _count_alerts_per_vehicle(inputs: Inputs, period: Column) -> DataFrame:
    """Count alerts per vehicle, type and period, deduplicating any replayed after a restart."""
    return (
        timed_alerts(inputs.table("alert_log"))
        .select("vehicle_id", "alert_type", "alert_value", "ts")
        .distinct()
        .groupBy("vehicle_id", "alert_type", period)
        .agg(F.count("*").alias("alerts"), F.max("alert_value").alias("max_value"))
    )
