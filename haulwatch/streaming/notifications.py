"""Rate-limited alert notifications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import MICROS_PER_MS, MINUTE_MS
from haulwatch.operators.alerts import ALERT_COLUMNS, flatten_alert_log
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.series import Series
from haulwatch.operators.throttle import throttle
from haulwatch.run import Run
from haulwatch.schemas import ALERT_SCHEMA
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.tables import AppendTable, KeyedTable
from haulwatch.streaming.runner import run_stream

COOLDOWN_MICROS = 5 * MINUTE_MS * MICROS_PER_MS
CHANNEL_KEY = ["vehicle_id", "alert_type"]


@job
def alert_throttle_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Send at most one notification per vehicle and alert type every five minutes of arrival time.

    Notifications are appended to an outbox, each with the number of alerts suppressed since the
    previous notification. A suppressed alert does not extend the cooldown.

    Returns:
        The outbox, one row per notification.
    """
    run = Run(spark, settings, "alert_throttle_stream")
    outbox = AppendTable(
        run.folder / "outbox", f"{ALERT_SCHEMA}, suppressed_before bigint, at bigint"
    )
    channel_table = KeyedTable(
        run.folder / "channels",
        "vehicle_id bigint, alert_type string, free_at bigint, backlog bigint",
        key=CHANNEL_KEY,
    )

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        alert_counts = alerts.groupBy(*CHANNEL_KEY).agg(F.count("*").alias("backlog"))
        prev_state = stage(
            channel_table.read(batch_id).join(alert_counts, CHANNEL_KEY, "semi")
        )
        sent = outbox.append(
            _throttle_notifications(alerts, prev_state), batch_id
        ).select(
            *CHANNEL_KEY,
            (F.col("at") + COOLDOWN_MICROS).alias("free_at"),
            (-F.col("suppressed_before") - 1).alias("backlog"),
        )
        new_state = (
            prev_state.unionByName(sent)
            .unionByName(alert_counts, allowMissingColumns=True)
            .groupBy(*CHANNEL_KEY)
            .agg(F.max("free_at").alias("free_at"), F.sum("backlog").alias("backlog"))
        )
        channel_table.upsert(new_state, batch_id)

    stream = (
        flatten_alert_log(run.inputs.stream("alert_log"))
        .where(F.isnotnull("alert_type"))
        .select(*ALERT_COLUMNS, F.unix_micros("arrived_at").alias("at"))
    )
    run_stream(run, stream, process_batch, replayable=False)
    return outbox.read().drop("at")


def _throttle_notifications(alerts: DataFrame, channel_state: DataFrame) -> DataFrame:
    """Return the alerts to send, given each channel's state.

    ``free_at`` is the end of the cooldown; ``backlog`` counts suppressed alerts not yet reported.
    """
    eligible = (
        Series.of(
            lookup_join(alerts, channel_state, CHANNEL_KEY, ["log_seq"]),
            CHANNEL_KEY,
            ["at", "log_seq"],
        )
        .running(position=(F.sum, F.lit(1)))
        .where(F.isnull("free_at") | (F.col("at") >= F.col("free_at")))
    )
    # A channel sends at most once per cooldown, so the time range bounds the window partition size.
    prev_position = F.lag("position").over(
        Window.partitionBy(*CHANNEL_KEY).orderBy("position")
    )
    suppressed_count = (
        F.col("position") - 1 - F.coalesce(prev_position, -F.col("backlog"), F.lit(0))
    )
    return throttle(eligible, COOLDOWN_MICROS).withColumn(
        "suppressed_before", suppressed_count
    )
