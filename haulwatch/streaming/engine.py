"""Streaming jobs for the engine feed. None of them drops late readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import is_true
from haulwatch.functions.clock import MINUTE_MS, SECOND_MS
from haulwatch.operators import feeds
from haulwatch.operators.alerts import is_over_revving, is_overheating
from haulwatch.operators.sessions import sessions
from haulwatch.operators.speed import TRIP_GAP_MS, by_vehicle_time
from haulwatch.operators.time_joins import closest, add_trailing_aggregates
from haulwatch.run import Run
from haulwatch.schemas import FIX_SCHEMA
from haulwatch.settings import AlertLimits, Settings
from haulwatch.sinks.tables import AppendTable, KeyedTable
from haulwatch.streaming.history import BLOCK_MS, FeedHistory, spans_near, stored_near
from haulwatch.streaming.runner import run_stream

RPM_LOOKBACK_MS = 5 * MINUTE_MS
POSITION_WINDOW_MS = 30 * SECOND_MS

READING_KEY = ["log_seq", "vehicle_id", "ts"]
TEMPERATURE_SCHEMA = (
    "log_seq bigint, vehicle_id bigint, ts bigint, engine_temperature int"
)
RPM_SCHEMA = "log_seq bigint, vehicle_id bigint, ts bigint, average_rpm int"
DISTINCT_READING_SCHEMA = (
    "vehicle_id bigint, ts bigint, engine_temperature int, average_rpm int"
)
SESSION_SCHEMA = (
    "vehicle_id bigint, start_ts bigint, end_ts bigint, readings bigint, max_temperature int, "
    "max_rpm int, overheat_alerts bigint, rpm_alerts bigint"
)
MATCH_SCHEMA = (
    f"{TEMPERATURE_SCHEMA}, rpm_alerts bigint, first_rpm_ts bigint, max_rpm int"
)
LOCATED_OVERHEAT_SCHEMA = f"{TEMPERATURE_SCHEMA}, fix_ts bigint, lat double, lon double"


@job
def sensor_dedup_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Deduplicate engine readings, regardless of how far apart the duplicates arrive.

    Duplicates share a ``ts``, so each batch is only checked against the matching time partitions.

    Returns:
        One row per distinct vehicle, timestamp, temperature and RPM.
    """
    run = Run(spark, settings, "sensor_dedup_stream")
    table = AppendTable(run.folder / "readings", DISTINCT_READING_SCHEMA, by_time=True)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        table.append(
            readings.subtract(stored_near(table, readings, (0, 0), batch_id)), batch_id
        )

    run_stream(
        run,
        _reading_stream(run).select(*table.schema.names),
        process_batch,
        replayable=True,
    )
    return table.read()


@job
def engine_sessions_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Sessionize engine readings and compute each session's peak values and alert counts.

    A session ends after ten minutes without a reading. A late reading can extend or merge sessions.

    Returns:
        One row per session, including open sessions.
    """
    run = Run(spark, settings, "engine_sessions_stream")
    table = KeyedTable(
        run.folder / "sessions",
        SESSION_SCHEMA,
        key=["vehicle_id", "start_ts", "end_ts"],
    )
    aggregations = {
        "readings": (F.sum, F.lit(1)),
        "max_temperature": (F.max, "engine_temperature"),
        "max_rpm": (F.max, "average_rpm"),
        "overheat_alerts": (
            F.sum,
            is_true(is_overheating(run.settings.limits)).cast("int"),
        ),
        "rpm_alerts": (
            F.sum,
            is_true(is_over_revving(run.settings.limits)).cast("int"),
        ),
    }

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        existing = spans_near(table, readings, TRIP_GAP_MS, BLOCK_MS, batch_id)
        table.replace(
            existing,
            sessions(readings, ["vehicle_id"], TRIP_GAP_MS, aggregations, existing),
            batch_id,
        )

    run_stream(run, _reading_stream(run), process_batch, replayable=False)
    return table.read()


@job
def rpm_overheat_pattern_stream(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Detect when over-revving is followed within five minutes by the onset of overheating.

    Matches are updated when a late reading adds an onset, invalidates one, or adds an RPM alert
    to an onset's lookback window.

    Returns:
        One row per matched onset, with the count, first timestamp and maximum RPM of the
        preceding RPM alerts.
    """
    run = Run(spark, settings, "rpm_overheat_pattern_stream")
    limits = run.settings.limits
    temperature_history = FeedHistory(run.folder, "temperatures", TEMPERATURE_SCHEMA)
    rpm_table = AppendTable(run.folder / "over_revving", RPM_SCHEMA, by_time=True)
    onset_table = KeyedTable(
        run.folder / "onsets", TEMPERATURE_SCHEMA, READING_KEY, by_time=True
    )
    match_table = KeyedTable(run.folder / "matches", MATCH_SCHEMA, key=["log_seq"])

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        temperatures = temperature_history.add(
            readings.dropna(subset="engine_temperature"), batch_id
        )
        changed_onsets = onset_table.upsert(
            _onset_changes(temperatures, limits), batch_id
        )
        new_rpm_alerts = rpm_table.append(
            readings.where(is_over_revving(limits)), batch_id
        )
        nearby_onsets = stored_near(
            onset_table, new_rpm_alerts, (0, RPM_LOOKBACK_MS), batch_id
        )
        affected_onsets = changed_onsets.unionByName(
            nearby_onsets.join(changed_onsets, "log_seq", "anti").withColumn(
                "deleted", F.lit(False)
            )
        )
        stored_rpm_alerts = stored_near(
            rpm_table, affected_onsets, (-RPM_LOOKBACK_MS, 0), batch_id
        )
        rpm_alerts = new_rpm_alerts.unionByName(
            stored_rpm_alerts.subtract(new_rpm_alerts)
        )
        match_table.upsert(
            _with_preceding_rpm_stats(affected_onsets, rpm_alerts), batch_id
        )

    run_stream(run, _reading_stream(run), process_batch, replayable=True)
    return match_table.read()


@job
def overheat_positions_stream(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Join each overheating reading to the position closest in time, within 30 seconds.

    Readings are written immediately, even if unmatched, and updated when a closer fix arrives, so
    the result does not depend on which feed is ahead.

    Returns:
        One row per overheating reading. The position is null if no fix is within the window.
    """
    run = Run(spark, settings, "overheat_positions_stream")
    fix_table = AppendTable(run.folder / "fixes", FIX_SCHEMA, by_time=True)
    overheat_table = KeyedTable(
        run.folder / "overheats", LOCATED_OVERHEAT_SCHEMA, READING_KEY, by_time=True
    )
    bounds_ms = (-POSITION_WINDOW_MS, POSITION_WINDOW_MS)
    reading_cols = [*READING_KEY, "engine_temperature"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fixes, readings = feeds.split_feeds(batch_df)
        fixes = fix_table.append(fixes, batch_id)
        new_overheats = readings.where(is_overheating(run.settings.limits)).select(
            *reading_cols
        )
        to_rematch = stored_near(overheat_table, fixes, bounds_ms, batch_id).join(
            new_overheats, "log_seq", "anti"
        )
        overheats = new_overheats.unionByName(to_rematch.select(*reading_cols))
        candidate_fixes = fixes.unionByName(
            stored_near(fix_table, overheats, bounds_ms, batch_id)
        )
        position_cols = [F.col("ts").alias("fix_ts"), "lat", "lon"]
        matched = closest(
            overheats,
            candidate_fixes,
            ["vehicle_id"],
            position_cols,
            POSITION_WINDOW_MS,
        )
        overheat_table.upsert(matched, batch_id)

    run_stream(run, run.inputs.both_streams(), process_batch, replayable=True)
    return overheat_table.read()


def _reading_stream(run: Run) -> DataFrame:
    return feeds.valid_readings(run.inputs.stream("vehicle_info")).drop("arrived_at")


def _onset_changes(temperatures: DataFrame, limits: AlertLimits) -> DataFrame:
    """Return new onsets, plus tombstones for stored overheats that now follow another overheat."""
    was_overheating = is_true(F.col("prev_temperature") > limits.engine_temperature)
    return (
        by_vehicle_time(temperatures)
        .lag(prev_temperature="engine_temperature", follows_fresh="fresh")
        .rows.where((F.col("fresh") | F.col("follows_fresh")) & is_overheating(limits))
        .where(~was_overheating | F.col("stored"))
        .withColumn("deleted", was_overheating)
    )


def _with_preceding_rpm_stats(onsets: DataFrame, rpm_alerts: DataFrame) -> DataFrame:
    return add_trailing_aggregates(
        onsets,
        rpm_alerts,
        ["vehicle_id"],
        ages_ms=(1, RPM_LOOKBACK_MS),
        rpm_alerts=(F.sum, F.lit(1)),
        first_rpm_ts=(F.min, "ts"),
        max_rpm=(F.max, "average_rpm"),
    ).dropna(subset="rpm_alerts")
