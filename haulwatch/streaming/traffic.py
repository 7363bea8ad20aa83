"""Streaming volume and data quality metrics for the position and engine feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import MINUTE_MS
from haulwatch.operators import feeds
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.tables import KeyedTable
from haulwatch.streaming.runner import run_aggregate

WINDOW_DURATION = "5 minutes"
# A valid message is stale if it arrives more than this long after its event time.
STALE_MS = MINUTE_MS

TRAFFIC_SCHEMA = (
    "feed string, window_start timestamp, messages bigint, invalid bigint, stale bigint"
)


@job
def feed_traffic_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count total, invalid and stale messages per feed in five-minute arrival-time windows.

    The log's arrival timestamps are reliable, so they are watermarked to bound the state. A window
    closes once both feeds are ``arrival_lateness_ms`` past its end. Later messages for that window
    are dropped and reported as ``dropped_by_watermark``.

    Returns:
        One row per feed and non-empty window.
    """
    run = Run(spark, settings, "feed_traffic_stream")
    traffic_table = KeyedTable(
        run.folder / "traffic", TRAFFIC_SCHEMA, key=["feed", "window_start"]
    )
    watermark_delay = f"{run.settings.arrival_lateness_ms} milliseconds"
    positions, readings = (
        run.inputs.stream(feed).withWatermark("arrived_at", watermark_delay)
        for feed in (feeds.POSITION_FEED, feeds.ENGINE_FEED)
    )
    is_valid = feeds.rejection_reason().isNull()
    is_stale = F.col("ts") < F.unix_millis("arrived_at") - STALE_MS
    counts = (
        feeds.both_feeds(positions, readings)
        .groupBy("feed", F.window("arrived_at", WINDOW_DURATION))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_valid).alias("invalid"),
            F.count_if(is_valid & is_stale).alias("stale"),
        )
        .select(
            "feed",
            F.col("window.start").alias("window_start"),
            "messages",
            "invalid",
            "stale",
        )
    )
    run_aggregate(run, counts, traffic_table.upsert)
    return traffic_table.read()
