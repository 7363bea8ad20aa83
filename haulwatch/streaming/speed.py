"""Incremental speed jobs that either drop late fixes or recompute the speeds they affect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import is_true
from haulwatch.functions.clock import utc_date
from haulwatch.functions.geo import haversine_km
from haulwatch.operators import feeds
from haulwatch.operators.keyed import get_latest_per_key
from haulwatch.operators.series import Series
from haulwatch.operators.speed import compute_moves, reported_speed, speed_kmh
from haulwatch.run import Run
from haulwatch.schemas import FIX_SCHEMA
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.tables import KeyedTable
from haulwatch.streaming.history import FeedHistory
from haulwatch.streaming.live_speeds import LiveSpeeds
from haulwatch.streaming.runner import run_stream

REPAIRABLE_SPEED_SCHEMA = (
    "log_seq bigint, vehicle_id bigint, ts bigint, prev_seq bigint, speed_kmh double, "
    "repaired boolean"
)


@job
def vehicle_speed_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute live speeds in event-time order, subject to the position feed's allowed lateness.

    Fixes more than ``position_lateness_ms`` behind the latest one go to a side table and are
    counted. A speed is appended once no earlier fix can be accepted. Until then it is buffered in
    a small table of pending speeds, which is included in the result.

    Returns:
        One row per on-time fix, with the previous on-time fix and the speed between them.
    """
    run = Run(spark, settings, "vehicle_speed_stream")
    speeds = LiveSpeeds(run, "vehicle_location")
    run_stream(run, _fix_stream(run), speeds.advance, replayable=False)
    return speeds.final().unionByName(speeds.waiting())


@job
def speed_late_repair(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Load each arrival date into the speed table and repair speeds affected by late fixes.

    Run daily to load everything that arrived since the last run. Each fix is first inserted with
    its speed as of its arrival date, then rows whose predecessor has changed are updated. A date
    may be loaded in several batches, and reloading fixes is idempotent.

    Returns:
        One row per repaired fix, with its old and new predecessor and speed.
    """
    run = Run(spark, settings, "speed_late_repair")
    history = FeedHistory(run.folder, "fixes", f"{FIX_SCHEMA}, day int")
    speed_table = KeyedTable(
        run.folder / "speeds",
        REPAIRABLE_SPEED_SCHEMA,
        key=["log_seq"],
        keep_history=True,
    )

    def upsert_speeds(moves: DataFrame, batch_id: int, repaired: bool) -> None:
        # Each micro-batch writes two table batches: inserts first, then repairs.
        columns = {"speed_kmh": reported_speed(), "repaired": F.lit(repaired)}
        speed_table.upsert(moves.withColumns(columns), 2 * batch_id + repaired)

    def process_batch(fixes: DataFrame, batch_id: int) -> None:
        fixes_with_history = history.add(
            fixes.withColumn("day", F.unix_date(utc_date("arrived_at"))), batch_id
        )
        is_new = ~F.col("stored")
        follows_new = ~F.col("prev_stored")
        moves = stage(
            compute_moves(fixes_with_history, prev_day="day", prev_stored="stored")
            .rows.where(is_new | follows_new)
            .withColumn("overtaken", is_true(F.col("prev_day") > F.col("day")))
            .drop("km", "elapsed_ms")
        )
        has_late_predecessor = F.col("overtaken")
        # Stored fixes from a date that is still being loaded count as reloads, not repairs.
        is_loading = F.col("day") >= F.lit(
            moves.where(is_new).agg(F.min("day")).first()[0]
        )
        as_of_moves = _moves_as_of_arrival(
            moves.where(is_loading & has_late_predecessor), moves
        )
        in_order_moves = moves.where(is_loading & ~has_late_predecessor).select(
            *as_of_moves.columns
        )
        upsert_speeds(in_order_moves.unionByName(as_of_moves), batch_id, repaired=False)
        upsert_speeds(
            moves.where(~is_loading | has_late_predecessor), batch_id, repaired=True
        )

    run_stream(run, _fix_stream(run), process_batch, replayable=True)
    return _build_repair_records(speed_table.changes.read())


def _fix_stream(run: Run) -> DataFrame:
    return feeds.valid_fixes(feeds.flatten(run.inputs.stream("vehicle_location")))


def _moves_as_of_arrival(out_of_order_fixes: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute each fix's move as of its arrival day, before its true predecessor arrived.

    On that day the predecessor was the last fix before a gap. A gap starts wherever the arrival day
    increases between consecutive fixes, so all days can be resolved in a single pass.
    """
    fix_cols = ["ts", "log_seq", "lat", "lon"]
    gap_edges = moves.where(F.col("day") > F.col("prev_day")).select(
        "vehicle_id",
        F.explode(F.sequence("prev_day", F.col("day") - 1)).alias("day"),
        *(F.col(f"prev_{name.removeprefix('log_')}").alias(name) for name in fix_cols),
        F.lit(1).alias("is_edge"),
    )
    probes = out_of_order_fixes.select(
        "vehicle_id", "day", *fix_cols, F.lit(0).alias("is_edge")
    )
    matched = Series.of(
        probes.unionByName(gap_edges),
        ["vehicle_id", "day"],
        ["ts", "log_seq", "is_edge"],
    ).running(edge=(F.max, F.when(F.col("is_edge") == 1, F.struct(*fix_cols))))
    distance_km = haversine_km("edge.lat", "edge.lon", "lat", "lon")
    return matched.rows.where(F.col("is_edge") == 0).select(
        "log_seq",
        "vehicle_id",
        "ts",
        F.col("edge.log_seq").alias("prev_seq"),
        F.col("edge.ts").alias("prev_ts"),
        speed_kmh(distance_km, "edge.ts", "ts").alias("speed_kmh"),
    )


def _build_repair_records(changes: DataFrame) -> DataFrame:
    def prefix_columns(prefix: str) -> list[Column]:
        return [
            F.col(name).alias(f"{prefix}_{name}") for name in ("prev_seq", "speed_kmh")
        ]

    loaded = get_latest_per_key(
        changes.where(~F.col("repaired")), ["log_seq"], ["changed_in"]
    )
    loaded = loaded.select("log_seq", "vehicle_id", "ts", *prefix_columns("old"))
    repaired = get_latest_per_key(
        changes.where("repaired"), ["log_seq"], ["changed_in"]
    )
    return loaded.join(
        repaired.select("log_seq", *prefix_columns("new")), "log_seq"
    ).select(
        "log_seq",
        "vehicle_id",
        "ts",
        "old_prev_seq",
        "new_prev_seq",
        "old_speed_kmh",
        "new_speed_kmh",
    )
