"""Streaming jobs that track each vehicle's latest status and detect signal loss."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import MICROS_PER_MS, MINUTE_MS
from haulwatch.operators import feeds
from haulwatch.operators.alerts import enrich
from haulwatch.operators.keyed import filter_by_vehicles
from haulwatch.operators.sessions import sessions
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.tables import KeyedTable
from haulwatch.streaming.history import StreamClock, spans_near
from haulwatch.streaming.runner import run_aggregate, run_stream

SIGNAL_LOSS_TIMEOUT_MICROS = 30 * MINUTE_MS * MICROS_PER_MS

STATUS_SCHEMA = (
    "vehicle_id bigint, position_ts bigint, lat double, lon double, engine_ts bigint, "
    "engine_temperature int, average_rpm int, driver_name string, license_plate string"
)
SPAN_SCHEMA = "vehicle_id bigint, start_ts bigint, end_ts bigint"
SIGNAL_LOSS_SCHEMA = "vehicle_id bigint, silent_since timestamp, back_at timestamp"


@job
def vehicle_status_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Maintain a status table with each vehicle's last known position and engine reading.

    Spark's state holds the latest row per vehicle and feed, so late rows never overwrite newer ones.

    Returns:
        One row per vehicle that has sent a valid message, with its driver and license plate.
    """
    run = Run(spark, settings, "vehicle_status_stream")
    status_table = KeyedTable(run.folder / "status", STATUS_SCHEMA, key=["vehicle_id"])

    def get_latest_record(feed: str, ts_alias: str, *value_cols: str) -> Column:
        record = F.struct(F.col("ts").alias(ts_alias), "log_seq", *value_cols)
        return F.max(F.when(F.col("feed") == feed, record))

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        status_table.upsert(enrich(updates, run.inputs.description()), batch_id)

    position = get_latest_record(feeds.POSITION_FEED, "position_ts", "lat", "lon")
    engine = get_latest_record(
        feeds.ENGINE_FEED, "engine_ts", "engine_temperature", "average_rpm"
    )
    stream = (
        run.inputs.both_streams()
        .where(feeds.rejection_reason().isNull())
        .groupBy("vehicle_id")
        .agg(position.alias("position"), engine.alias("engine"))
        .select("vehicle_id", "position.*", "engine.*")
        .drop("log_seq")
    )
    run_aggregate(run, stream, process_batch)
    return status_table.read()


@job
def signal_loss_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Alert when a tracker sends no messages for thirty minutes, and record when it recovers.

    Stream time is the latest arrival time across the feed, so an outage is reported as soon as any
    message advances it past the timeout. A micro-batch reads each vehicle's first-seen and
    last-seen times, and only the stored gaps that its rows may fall into.

    Returns:
        One row per outage. ``back_at`` is null while the outage is ongoing.
    """
    run = Run(spark, settings, "signal_loss_stream")
    clock = StreamClock(run.folder)
    seen_table = KeyedTable(run.folder / "heard", SPAN_SCHEMA, key=["vehicle_id"])
    gap_table = KeyedTable(
        run.folder / "gaps", SPAN_SCHEMA, key=["vehicle_id", "start_ts", "end_ts"]
    )
    outage_table = KeyedTable(
        run.folder / "silences", SIGNAL_LOSS_SCHEMA, key=["vehicle_id", "silent_since"]
    )

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        prev_time, stream_time = clock.advance(arrivals, "ts", batch_id)
        heartbeats = arrivals.dropna()
        seen_spans = seen_table.read(batch_id)
        old_gaps = spans_near(
            gap_table, heartbeats, 0, SIGNAL_LOSS_TIMEOUT_MICROS, batch_id
        )
        prev_spans = _subtract_gaps(
            filter_by_vehicles(seen_spans, heartbeats), old_gaps
        )
        active_spans = stage(
            sessions(
                heartbeats,
                ["vehicle_id"],
                SIGNAL_LOSS_TIMEOUT_MICROS,
                earlier=prev_spans,
            )
        )
        bounds = F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
        seen_table.upsert(active_spans.groupBy("vehicle_id").agg(*bounds), batch_id)
        new_gaps = _gaps_between_spans(active_spans)
        gap_table.replace(old_gaps, new_gaps, batch_id)
        outage_table.replace(
            _detect_signal_loss(old_gaps, seen_spans, prev_time),
            _detect_signal_loss(new_gaps, seen_table.read(batch_id + 1), stream_time),
            batch_id,
        )

    arrival_ts = F.unix_micros("arrived_at").alias("ts")
    stream = run.inputs.stream("vehicle_location").select("vehicle_id", arrival_ts)
    run_stream(run, stream, process_batch, replayable=False)
    return outage_table.read()


def _gaps_between_spans(spans: DataFrame) -> DataFrame:
    """Return the gaps between each vehicle's consecutive spans."""
    next_start = F.lead("start_ts").over(
        Window.partitionBy("vehicle_id").orderBy("start_ts")
    )
    gaps = spans.select("vehicle_id", "end_ts", next_start)
    return gaps.toDF("vehicle_id", "start_ts", "end_ts").dropna()


def _subtract_gaps(seen_spans: DataFrame, gaps: DataFrame) -> DataFrame:
    """Subtract ``gaps`` from each vehicle's first-seen to last-seen span."""
    unbounded = F.lit(None).cast("bigint")
    outer_gaps = F.stack(F.lit(2), unbounded, "start_ts", "end_ts", unbounded)
    return _gaps_between_spans(gaps.union(seen_spans.select("vehicle_id", outer_gaps)))


def _detect_signal_loss(
    gaps: DataFrame, seen_spans: DataFrame, stream_time: int | None
) -> DataFrame:
    """Return resolved outages, plus ongoing ones that exceed the timeout as of ``stream_time``."""
    timed_out = seen_spans.where(
        F.col("end_ts") < F.lit(stream_time) - SIGNAL_LOSS_TIMEOUT_MICROS
    )
    ongoing = timed_out.select("vehicle_id", F.col("end_ts").alias("start_ts"))
    return gaps.unionByName(ongoing, allowMissingColumns=True).select(
        "vehicle_id",
        F.timestamp_micros("start_ts").alias("silent_since"),
        F.timestamp_micros("end_ts").alias("back_at"),
    )
