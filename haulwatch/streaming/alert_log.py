"""Streaming consumers of the keyed alert log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import floor_div
from haulwatch.functions.clock import MINUTE_MS, event_time
from haulwatch.operators.alerts import enrich, flatten_alert_log, timed_alerts
from haulwatch.operators.keyed import get_latest_per_key
from haulwatch.operators.lateness import with_lateness
from haulwatch.run import Run
from haulwatch.schemas import ALERT_FIELDS, ATTRIBUTE_FIELDS
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import cached
from haulwatch.sinks.tables import KeyedTable
from haulwatch.streaming.history import StreamClock
from haulwatch.streaming.runner import run_aggregate, run_stream

WINDOW_MS = 15 * MINUTE_MS
SLIDE_MS = 5 * MINUTE_MS
GROUP_KEY = ["alert_type", "vehicle_brand"]

CURRENT_COUNT_SCHEMA = (
    "alert_type string, vehicle_brand string, vehicles bigint, max_value int"
)
WINDOW_COUNT_SCHEMA = "window_start bigint, alert_type string, vehicle_brand string, alerts bigint, max_value int"


@job
def alert_enrichment_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Maintain an enriched table of current alerts from the alert log, applying deletes.

    The latest message per vehicle in log order is kept, even if its event time is older.

    Returns:
        One row per vehicle whose latest message is not a tombstone.
    """
    run = Run(spark, settings, "alert_enrichment_stream")
    return _maintain_current_alerts(run).read()


@job
def current_alert_counts_stream(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Maintain vehicle counts by current alert type and brand.

    A maximum cannot be retracted incrementally, so each batch re-aggregates the current alerts
    (one row per vehicle) and writes the groups that changed or became empty.

    Returns:
        One row per alert type and brand, with the vehicle count and maximum current alert value.
    """
    run = Run(spark, settings, "current_alert_counts_stream")
    counts_table = KeyedTable(
        run.folder / "counts", CURRENT_COUNT_SCHEMA, key=GROUP_KEY
    )

    def update_counts(current_table: KeyedTable, batch_id: int) -> None:
        groups = current_table.read(batch_id + 1).groupBy(*GROUP_KEY)
        totals = groups.agg(
            F.count("*").alias("vehicles"), F.max("alert_value").alias("max_value")
        )
        counts_table.replace(counts_table.read(batch_id), totals, batch_id)

    _maintain_current_alerts(run, then=update_counts)
    return counts_table.read()


@job
def alert_window_counts_stream(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Count alerts by type and brand in 15-minute windows that slide every 5 minutes.

    Alerts more than ``alert_lateness_ms`` behind the latest event time are dropped and counted as
    late. Open windows are upserted in every batch, so partial results are always visible.

    Returns:
        One row per window, type and brand. ``window_start`` is in epoch milliseconds.
    """
    run = Run(spark, settings, "alert_window_counts_stream")
    max_lateness_ms = run.settings.alert_lateness_ms
    key = ["window_start", *GROUP_KEY]
    clock = StreamClock(run.folder)
    by_arrival = run.inputs.is_topic("alert_log")
    counts_table = KeyedTable(run.folder / "counts", WINDOW_COUNT_SCHEMA, key)

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        prev_max_ts, _ = clock.advance(alerts, "ts", batch_id)
        watermark = F.lit(prev_max_ts) - max_lateness_ms
        open_windows = counts_table.read(batch_id).where(
            F.col("window_start") > watermark - WINDOW_MS
        )
        with cached(
            _aggregate_per_slide(
                with_lateness(alerts, prev_max_ts, by_arrival), max_lateness_ms
            )
        ) as slides:
            late_count = (
                slides.where("late").agg(F.zeroifnull(F.sum("alerts"))).first()[0]
            )
            run.report(batch_id, late_alerts=late_count)
            increments = _assign_windows(
                enrich(slides.where(~F.col("late")), run.inputs.description())
            )
            totals = (
                open_windows.unionByName(increments.select(*counts_table.columns))
                .groupBy(*key)
                .agg(
                    F.sum("alerts").alias("alerts"),
                    F.max("max_value").alias("max_value"),
                )
            )
            counts_table.replace(open_windows, totals, batch_id)

    run_stream(
        run,
        timed_alerts(run.inputs.stream("alert_log")),
        process_batch,
        replayable=False,
    )
    return counts_table.read()


def _maintain_current_alerts(
    run: Run, then: Callable[[KeyedTable, int], None] | None = None
) -> KeyedTable:
    """Maintain the enriched current alerts, with each vehicle's latest message in Spark state."""
    current_table = KeyedTable(
        run.folder / "enriched_alerts",
        f"vehicle_id bigint, {ALERT_FIELDS}, event_time timestamp, {ATTRIBUTE_FIELDS}",
        key=["vehicle_id"],
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        timestamped_df = messages.withColumn("event_time", event_time("ts"))
        current_table.upsert(enrich(timestamped_df, run.inputs.description()), batch_id)
        if then is not None:
            then(current_table, batch_id)

    entries = flatten_alert_log(run.inputs.stream("alert_log")).drop("arrived_at")
    run_aggregate(
        run, get_latest_per_key(entries, ["vehicle_id"], ["log_seq"]), process_batch
    )
    return current_table


def _aggregate_per_slide(alerts: DataFrame, max_lateness_ms: int) -> DataFrame:
    """Pre-aggregate alerts by vehicle and slide, before enrichment and fan-out to three windows."""
    slide = event_time(floor_div("ts", SLIDE_MS) * SLIDE_MS).alias("slide")
    is_late = (F.col("lateness_ms") > max_lateness_ms).alias("late")
    return alerts.groupBy("vehicle_id", "alert_type", slide, is_late).agg(
        F.count("*").alias("alerts"), F.max("alert_value").alias("max_value")
    )


def _assign_windows(slides: DataFrame) -> DataFrame:
    window = F.window("slide", f"{WINDOW_MS} milliseconds", f"{SLIDE_MS} milliseconds")
    return slides.select("*", window).withColumn(
        "window_start", F.unix_millis("window.start")
    )
