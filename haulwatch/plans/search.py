"""Batch jobs that load the search indices and report on the messages submitted for indexing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import floor_div
from haulwatch.functions import strict_json as json
from haulwatch.functions.clock import HOUR_MS, event_time
from haulwatch.functions.geo import map_tile
from haulwatch.operators import documents
from haulwatch.operators.alerts import enrich, flatten_alert_log
from haulwatch.run import Run
from haulwatch.schemas import (
    ALERT_FIELDS,
    ATTRIBUTE_FIELDS,
    ENRICHED_ALERT_TOPIC,
    LOCATION_TOPIC,
)
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.search_index import SearchIndex
from haulwatch.sources.inputs import Inputs

DASHBOARD_ZOOM = 8
RANKED_PANELS = ("top_drivers", "top_vehicles")
RANKED_PANEL_ROWS = 10


@job
def location_documents(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Index stored positions as documents with a keyword id, a date and a geo point.

    Rows that the index would reject are quarantined and counted. Reruns only add new documents.

    Returns:
        One row per document, as read back from the index.
    """
    run = Run(spark, settings, "location_documents")
    locations = run.inputs.table("vehicle_location")
    index = SearchIndex(run.folder / "indices", LOCATION_TOPIC)
    index.add_missing(documents.position_documents(locations))
    malformed = locations.withColumn("reason", documents.position_flaw()).dropna(
        subset="reason"
    )
    run.report(malformed_rows=run.snapshot("malformed").replace(malformed).count())
    indexed = index.read(
        "vehicle_id string, ts bigint, location struct<lat: double, lon: double>"
    )
    return indexed.select(
        "log_seq", "vehicle_id", event_time("ts").alias("ts"), "location.*"
    )


@job
def alert_documents(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Enrich and index every version in the alert log, so dashboards can show the history.

    Deletions are counted but not applied to the index. Alerts with an invalid timestamp are
    counted and skipped.

    Returns:
        One row per document, as read back from the index.
    """
    run = Run(spark, settings, "alert_documents")
    entries = flatten_alert_log(run.inputs.table("alert_log"))
    valid_alerts = entries.where(~F.col("deleted") & ~documents.has_bad_ts())
    index = SearchIndex(run.folder / "indices", ENRICHED_ALERT_TOPIC)
    enriched = enrich(valid_alerts, run.inputs.description())
    index.add_missing(documents.alert_documents(enriched, "log_seq"))
    skipped_counts = entries.agg(
        F.count_if("deleted").alias("ignored_deletions"),
        F.count_if(documents.has_bad_ts()).alias("malformed_alerts"),
    )
    run.report(**skipped_counts.first().asDict())
    indexed = index.read(f"vehicle_id bigint, {ALERT_FIELDS}, {ATTRIBUTE_FIELDS}")
    return indexed.withColumn("ts", event_time("ts"))


@job
def index_rejects(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count the messages submitted for indexing by outcome: indexed, ignored or the drop reason.

    Dropped messages are written to a dead-letter table with their payloads.

    Returns:
        One row per topic and ``outcome``: ``indexed``, ``null_payload``, ``not_object``, ``bad_ts``
        or ``bad_location``.
    """
    run = Run(spark, settings, "index_rejects")
    validated = documents.vet_messages(run.inputs.spread("index_messages"))
    dropped_payload = F.when(documents.is_dropped(), F.col("payload")).alias("payload")
    outcomes = stage(
        validated.select("log_seq", "topic", "outcome", dropped_payload).distinct()
    )
    run.snapshot("dropped").replace(outcomes.where(documents.is_dropped()))
    return outcomes.groupBy("topic", "outcome").agg(
        F.count("*").alias("messages"),
        F.min("log_seq").alias("first_seq"),
        F.max("log_seq").alias("last_seq"),
    )


@job
def alert_dashboard(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute all panels of the operator dashboard in a single pass over the indexed documents.

    The panels are ``alert_total``, ``alerts_by_type``, ``alerts_by_hour``, ``alerts_by_brand``,
    ``top_drivers``, ``top_vehicles``, ``position_total``, ``positions_by_hour`` and
    ``position_map``.

    Returns:
        One row per ``panel`` and aggregation bucket. ``label`` (a brand, driver, vehicle or map
        tile), ``alert_type`` and ``hour`` are populated only if the panel groups by them.
    """
    buckets = (
        _indexed_fields(Inputs(spark, settings).spread("index_messages"))
        .select("vehicle", "ts", "alert_value", F.inline(_panel_buckets()))
        .withColumn("value", F.when(F.isnotnull("alert_type"), F.col("alert_value")))
        .groupBy("panel", "label", "alert_type", "hour")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            event_time(F.max("ts")).alias("last_seen"),
        )
    )
    buckets = stage(buckets)
    is_ranked = F.col("panel").isin(*RANKED_PANELS)
    rank = F.row_number().over(
        Window.partitionBy("panel").orderBy(F.desc("documents"), "label")
    )
    ranked = buckets.where(is_ranked & F.isnotnull("label")).withColumn("place", rank)
    return ranked.where(F.col("place") <= RANKED_PANEL_ROWS).unionByName(
        buckets.where(~is_ranked), allowMissingColumns=True
    )


def _indexed_fields(messages: DataFrame) -> DataFrame:
    """Extract the dashboard fields from indexed messages and deduplicate the rows."""
    lat, lon = documents.coordinates()
    vehicle = documents.vehicle_keyword(F.get_json_object("payload", "$.vehicle_id"))
    text_fields = ("alert_type", "vehicle_brand", "driver_name")
    return (
        documents.vet_messages(messages)
        .where(F.col("outcome") == documents.INDEXED)
        .select(
            "topic",
            "log_seq",
            lat.alias("lat"),
            lon.alias("lon"),
            vehicle.alias("vehicle"),
            json.as_integer(json.get_field("document", "$.ts")).alias("ts"),
            json.as_number(json.get_field("document", "$.alert_value")).alias(
                "alert_value"
            ),
            *(
                json.as_text(json.get_field("document", f"$.{name}")).alias(name)
                for name in text_fields
            ),
        )
        .distinct()
    )


def _panel_buckets() -> Column:
    """Return an array of the panel buckets that a document contributes to."""
    null_str = F.lit(None).cast("string")
    null_ts = F.lit(None).cast("timestamp")

    def make_bucket(
        panel: str,
        label: Column = null_str,
        alert_type: Column = null_str,
        hour: Column = null_ts,
    ) -> Column:
        fields = {
            "panel": F.lit(panel),
            "label": label,
            "alert_type": alert_type,
            "hour": hour,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    alert_type = F.col("alert_type")
    hour = event_time(floor_div("ts", HOUR_MS) * HOUR_MS)
    tile = F.concat_ws(
        "/", F.lit(DASHBOARD_ZOOM), *map_tile("lat", "lon", DASHBOARD_ZOOM)
    )
    position_buckets = F.array(
        make_bucket("position_total"),
        make_bucket("positions_by_hour", hour=hour),
        make_bucket("position_map", F.when(F.isnotnull("lat"), tile)),
    )
    alert_buckets = F.array(
        make_bucket("alert_total"),
        make_bucket("alerts_by_type", alert_type=alert_type),
        make_bucket("alerts_by_hour", alert_type=alert_type, hour=hour),
        make_bucket("alerts_by_brand", F.col("vehicle_brand"), alert_type),
        make_bucket("top_drivers", F.col("driver_name")),
        make_bucket("top_vehicles", F.col("vehicle")),
    )
    return F.when(F.col("topic") == LOCATION_TOPIC, position_buckets).otherwise(
        alert_buckets
    )
