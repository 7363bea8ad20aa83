"""Batch jobs that compute speeds and alerts from the stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import is_true
from haulwatch.functions.clock import event_time
from haulwatch.operators import alerts, documents, feeds
from haulwatch.operators.keyed import get_latest_per_key
from haulwatch.operators.speed import (
    is_valid_trip_move,
    moves_with_speed,
    compute_moves,
    build_speed_table,
)
from haulwatch.operators.time_joins import as_of_join
from haulwatch.run import Run
from haulwatch.schemas import ENRICHED_ALERT_TOPIC, LOCATION_TOPIC
from haulwatch.session import run_concurrently
from haulwatch.settings import Settings
from haulwatch.sinks.folders import Folder
from haulwatch.sinks.search_index import SearchIndex
from haulwatch.sinks.snapshots import publish_version
from haulwatch.sources.inputs import Inputs

SPEED_VIEW = "vehicle_speed"
CANDIDATE_THRESHOLDS = {
    alerts.SPEEDING: (100, 110, 120, 130, 140),
    alerts.OVERHEATING: (190, 200, 210, 220, 230),
    alerts.OVER_REVVING: (6500, 7000, 7500, 8000, 8500),
}


@job
def vehicle_speed(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Pair each GPS fix with the previous one and compute the speed between them.

    The result is also registered as the temporary view ``vehicle_speed``, for use in SQL.

    Returns:
        One row per valid fix. ``speed_kmh`` is 0 for a vehicle's first fix, and null if the
        previous fix falls in the same second.
    """
    build_speed_table(Inputs(spark, settings).fixes()).createOrReplaceTempView(
        SPEED_VIEW
    )
    return spark.table(SPEED_VIEW)


@job
def alerts_enriched(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Return all speed, temperature and rpm alerts, enriched with brand, driver and plate.

    Returns:
        One row per alert, with the ``log_seq`` of the feed row that triggered it.
    """
    inputs = Inputs(spark, settings)
    return alerts.enrich(_detect_alerts(inputs), inputs.description())


@job
def alerts_enriched_current(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Return each vehicle's latest alert with brand, driver and plate, without writing output.

    Returns:
        One row per vehicle with at least one alert.
    """
    inputs = Inputs(spark, settings)
    current = alerts.current_alerts(_detect_alerts(inputs)).drop("log_seq")
    return alerts.enrich(current, inputs.description())


@job
def telemetry_backfill_job(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Rebuild every output from the stored feeds and return the enriched alert history.

    Quarantine, speeds, alert history, current alerts and search indices are published atomically
    as one new version, so reruns create no duplicates and a failed run leaves the previous version
    active.

    Returns:
        One row per alert, with its event time and vehicle attributes.
    """
    run = Run(spark, settings, "telemetry_backfill_job")
    for table in ("vehicle_location", "vehicle_info", "vehicle_description"):
        run.inputs.check_schema(table)
    version = publish_version(
        run.folder, lambda draft: _write_backfill(run.inputs, draft)
    )
    return spark.read.parquet((version / "enriched_history").path)


@job
def alerts_current_merge(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Upsert newly detected alerts into the stored table of current alerts.

    The first run seeds the table from the alert log. A stored alert is replaced only by a strictly
    newer one, so the merge is idempotent. ``action`` records the outcome for each vehicle.

    Returns:
        One row per vehicle with an alert, marked ``inserted``, ``updated`` or ``kept``.
    """
    run = Run(spark, settings, "alerts_current_merge")
    table = run.snapshot("current_alerts")
    compacted = get_latest_per_key(
        run.inputs.table("alert_log").drop("arrived_at"), ["vehicle_id"], ["log_seq"]
    )
    existing = table.read_or_create(
        compacted.dropna(subset="alert").select("vehicle_id", "alert.*")
    )
    incoming = alerts.current_alerts(_detect_alerts(run.inputs))

    alert = F.struct("alert_type", "alert_value", "ts")
    should_replace = F.isnotnull("new") & ~is_true(F.col("old.ts") >= F.col("new.ts"))
    merged = (
        existing.select("vehicle_id", alert.alias("old"))
        .join(incoming.select("vehicle_id", alert.alias("new")), "vehicle_id", "full")
        .withColumn(
            "alert", F.when(should_replace, F.col("new")).otherwise(F.col("old"))
        )
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(should_replace, "updated")
        .otherwise("kept")
    )
    return table.replace(merged.select("vehicle_id", "alert.*", action.alias("action")))


@job
def sensor_alerts_located(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """As-of join engine alerts to the vehicle's last known position and add that fix's age.

    Returns:
        One row per temperature or rpm alert. The position is null before the vehicle's first fix.
    """
    inputs = Inputs(spark, settings)
    engine_alerts = alerts.sensor_alerts(inputs.readings(), inputs.settings.limits)
    position_columns = ["lat", "lon", F.col("ts").alias("fix_ts")]
    located = as_of_join(
        engine_alerts, inputs.fixes(), ["vehicle_id"], position_columns
    )
    return located.withColumn("fix_age_ms", F.col("ts") - F.col("fix_ts")).drop(
        "fix_ts"
    )


@job
def threshold_sweep(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count the alerts and vehicles each candidate threshold would flag, to assess rule changes.

    Returns:
        One row per alert type and candidate threshold, with counts of values ``measured``, values
        above the threshold, and vehicles that exceeded it.
    """
    inputs = Inputs(spark, settings)
    sensor_metrics = {
        alerts.OVERHEATING: "engine_temperature",
        alerts.OVER_REVVING: "average_rpm",
    }
    speed_sweep = _sweep_thresholds(
        moves_with_speed(inputs.fixes()).rows, {alerts.SPEEDING: "speed_kmh"}
    )
    return speed_sweep.unionByName(_sweep_thresholds(inputs.readings(), sensor_metrics))


@job
def driver_scorecard(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compare drivers by alerts per 100 km, excluding speeds caused by GPS glitches.

    Returns:
        One row per driver name, with km and alerts summed over that driver's vehicles. The rate is
        null if the total distance is under 1 km.
    """
    inputs = Inputs(spark, settings)
    limits = inputs.settings.limits
    driving_stats = (
        compute_moves(inputs.fixes())
        .rows.where(is_valid_trip_move())
        .groupBy("vehicle_id")
        .agg(
            F.sum("km").alias("km"),
            F.count_if(alerts.is_speeding(limits)).alias("speed_alerts"),
        )
    )
    engine_stats = (
        inputs.readings()
        .groupBy("vehicle_id")
        .agg(
            F.count_if(alerts.is_overheating(limits)).alias("overheat_alerts"),
            F.count_if(alerts.is_over_revving(limits)).alias("rpm_alerts"),
        )
    )
    count_columns = ("speed_alerts", "overheat_alerts", "rpm_alerts")
    rate = F.when(F.col("km") >= 1, 100 * sum(map(F.col, count_columns)) / F.col("km"))
    return (
        inputs.description()
        .join(driving_stats, "vehicle_id", "left")
        .join(engine_stats, "vehicle_id", "left")
        .groupBy("driver_name")
        .agg(
            F.count("*").alias("vehicles"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("km", *count_columns)),
        )
        .withColumn("alerts_per_100km", rate)
    )


def _detect_alerts(inputs: Inputs) -> DataFrame:
    return alerts.all_alerts(
        compute_moves(inputs.fixes()).rows, inputs.readings(), inputs.settings.limits
    )


def _write_backfill(inputs: Inputs, folder: Folder) -> None:
    def enrich_alerts(df: DataFrame) -> DataFrame:
        return alerts.enrich(
            df.withColumn("event_time", event_time("ts")), inputs.description()
        )

    def index_documents(topic: str, df: DataFrame) -> None:
        SearchIndex(folder / "indices", topic).append(df, batch=0)

    def write_enriched_history() -> None:
        df = (folder / "enriched_history").write_rows(enrich_alerts(history))
        index_documents(
            ENRICHED_ALERT_TOPIC, documents.alert_documents(df, "log_seq", "alert_type")
        )

    def write_current_alerts() -> None:
        current = (folder / "current_alerts").write_rows(alerts.current_alerts(history))
        (folder / "enriched_alerts").write_rows(enrich_alerts(current))

    locations = inputs.table("vehicle_location")
    speeds, *_ = run_concurrently(
        folder.spark,
        lambda: (folder / "speeds").write_rows(build_speed_table(inputs.fixes())),
        lambda: (folder / "quarantine").write_rows(
            feeds.invalid_rows(inputs.both_feeds())
        ),
        lambda: index_documents(
            LOCATION_TOPIC, documents.position_documents(locations)
        ),
    )
    detected_alerts = alerts.all_alerts(
        speeds, inputs.readings(), inputs.settings.limits
    )
    history = (folder / "alert_history").write_rows(detected_alerts)
    run_concurrently(folder.spark, write_enriched_history, write_current_alerts)


def _sweep_thresholds(df: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Evaluate all candidate thresholds in one pass: count per vehicle, sum, then unpivot."""
    candidates = {
        f"{alert_type}_{limit}": (alert_type, limit)
        for alert_type in metrics
        for limit in CANDIDATE_THRESHOLDS[alert_type]
    }
    vehicle_counts = df.groupBy("vehicle_id").agg(
        *(F.count(metric).alias(alert_type) for alert_type, metric in metrics.items()),
        *(
            F.count_if(F.col(metrics[alert_type]) > limit).alias(count_column)
            for count_column, (alert_type, limit) in candidates.items()
        ),
    )
    result_structs = (
        F.struct(
            F.lit(alert_type).alias("alert_type"),
            F.lit(limit).alias("threshold"),
            F.zeroifnull(F.sum(alert_type)).alias("measured"),
            F.zeroifnull(F.sum(count_column)).alias("alerts"),
            F.count_if(F.col(count_column) > 0).alias("vehicles"),
        )
        for count_column, (alert_type, limit) in candidates.items()
    )
    return vehicle_counts.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
