"""Alert enrichment with a small cache that avoids repeated dimension lookups for hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import is_true, is_in_integers
from haulwatch.operators.alerts import ALERT_COLUMNS, flatten_alert_log
from haulwatch.operators.dimension import enrich_as_of
from haulwatch.operators.keyed import get_latest_per_key, filter_by_vehicles
from haulwatch.operators.series import Series
from haulwatch.operators.throttle import throttle
from haulwatch.operators.time_joins import as_of_join
from haulwatch.run import Run
from haulwatch.schemas import ALERT_SCHEMA, ATTRIBUTE_FIELDS, ATTRIBUTES
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.tables import AppendTable
from haulwatch.sources.inputs import Inputs
from haulwatch.streaming.runner import run_stream

# Maximum number of vehicle IDs pushed down to the dimension source, so it reads only their rows.
MAX_PUSHDOWN_VEHICLE_IDS = 1_000
ARRIVAL_ORDER = ("at", "log_seq")
CACHE_SCHEMA = f"vehicle_id bigint, loaded_at timestamp, {ATTRIBUTE_FIELDS}"
ENRICHED_SCHEMA = f"{ALERT_SCHEMA}, arrived_at timestamp, {ATTRIBUTE_FIELDS}, cache_hit boolean, loaded_at timestamp"


@job
def alert_enrichment_cached_stream(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Enrich streaming alerts from a changing dimension using a bounded TTL cache.

    Each entry expires ``cache_ttl_s`` seconds after its ``loaded_at``, measured in arrival time.
    Only misses are looked up, so a micro-batch with no misses reads no dimension table. Entries
    loaded in a micro-batch also serve its later alerts, and the latest ``cache_rows`` entries are
    retained afterwards. ``cache_hit`` is true for alerts that needed no lookup.

    Returns:
        One row per logged alert.
    """
    run = Run(spark, settings, "alert_enrichment_cached_stream")
    ttl_us = run.settings.cache_ttl_s * 1_000_000
    cache_table = AppendTable(run.folder / "cache", CACHE_SCHEMA, merge=False)
    enriched_table = AppendTable(run.folder / "enriched_alerts", ENRICHED_SCHEMA)

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        cache_df = cache_table.batch(batch_id - 1)
        is_hit = is_true(F.col("at") < F.unix_micros("loaded_at") + ttl_us)
        joined_df = alerts.join(F.broadcast(cache_df), "vehicle_id", "left").withColumn(
            "cache_hit", is_hit
        )
        enriched_df = joined_df.where("cache_hit")
        misses = joined_df.where(~is_hit).select(*alerts.columns)
        if not misses.isEmpty():
            lookups = stage(
                throttle(Series.of(misses, ["vehicle_id"], ARRIVAL_ORDER), ttl_us)
            )
            loaded_df = stage(_lookup_attributes(lookups, run.inputs))
            enriched_df = enriched_df.unionByName(_enrich_from_loads(misses, loaded_df))
            cache_df = cache_df.unionByName(loaded_df.select(*cache_df.columns))
        latest_df = get_latest_per_key(cache_df, ["vehicle_id"], ["loaded_at"]).sort(
            F.desc("loaded_at"), "vehicle_id"
        )
        cache_table.append(latest_df.limit(run.settings.cache_rows), batch_id)
        enriched_table.append(enriched_df, batch_id)

    stream = (
        flatten_alert_log(run.inputs.stream("alert_log"))
        .where(~F.col("deleted"))
        .select(*ALERT_COLUMNS, "arrived_at", F.unix_micros("arrived_at").alias("at"))
    )
    run_stream(run, stream, process_batch, replayable=False)
    return enriched_table.read()


def _lookup_attributes(alerts: DataFrame, inputs: Inputs) -> DataFrame:
    """Look up vehicle attributes from the source as of each alert's arrival time."""
    vehicles = alerts.select("vehicle_id").distinct().take(MAX_PUSHDOWN_VEHICLE_IDS + 1)

    def apply_vehicle_filter(df: DataFrame) -> DataFrame:
        if len(vehicles) > MAX_PUSHDOWN_VEHICLE_IDS:
            return filter_by_vehicles(df, alerts)
        return df.where(
            is_in_integers("vehicle_id", (row.vehicle_id for row in vehicles))
        )

    sources = map(
        apply_vehicle_filter, (inputs.description(), inputs.table("vehicle_requests"))
    )
    arrival_time = F.col("arrived_at")
    return enrich_as_of(alerts, arrival_time, *sources).withColumn(
        "loaded_at", arrival_time
    )


def _enrich_from_loads(misses: DataFrame, loaded_df: DataFrame) -> DataFrame:
    lookup_cols = [*ATTRIBUTES, "loaded_at", F.col("log_seq").alias("loaded_by")]
    enriched_df = as_of_join(
        misses, loaded_df, ["vehicle_id"], lookup_cols, ARRIVAL_ORDER, ARRIVAL_ORDER
    )
    return enriched_df.withColumn(
        "cache_hit", F.col("log_seq") != F.col("loaded_by")
    ).drop("loaded_by")
