"""The streaming alerting pipeline and its variants. None of them drops late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch import schemas
from haulwatch.catalog import job
from haulwatch.operators import feeds, wire
from haulwatch.operators.alerts import enrich, sensor_alerts
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.schema_store import SchemaStore
from haulwatch.sinks.tables import AppendTable, KeyedTable
from haulwatch.streaming.alert_tables import AlertTables
from haulwatch.streaming.runner import run_stream


@job
def telemetry_alerting_job(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Run the end-to-end pipeline from both feeds to each vehicle's current enriched alert.

    Invalid rows are quarantined. Speed, temperature and rpm alerts are upserted into one table
    keyed by vehicle, whose changelog is then applied to the enriched table. If configured, the
    ``vehicle_alerts`` and ``enriched_alerts`` sinks receive these changes as upsert messages.

    Returns:
        The enriched table, one row per vehicle that has raised an alert.
    """
    run = Run(spark, settings, "telemetry_alerting_job")
    tables = AlertTables(run)
    quarantine = _quarantine_table(run)
    enriched_table = KeyedTable(
        run.folder / "enriched_alerts",
        f"vehicle_id bigint, {schemas.ALERT_FIELDS}, {schemas.ATTRIBUTE_FIELDS}",
        key=["vehicle_id"],
    )
    SchemaStore(run.folder).add(
        wire.enriched_alert_schema(run.settings.enriched_schema_id)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(feeds.invalid_rows(batch_df), batch_id)
        changes = tables.promote(
            tables.detect(*feeds.split_feeds(batch_df), batch_id), batch_id
        )
        run.forward(
            "vehicle_alerts",
            wire.to_upsert_records(changes, run.settings.alert_schema_id),
        )
        changes = enriched_table.upsert(
            enrich(changes, run.inputs.description()), batch_id
        )
        records = wire.to_upsert_records(
            changes, run.settings.enriched_schema_id, schemas.ATTRIBUTES
        )
        run.forward("enriched_alerts", records)

    run_stream(run, run.inputs.both_streams(), process_batch, replayable=True)
    return enriched_table.read()


@job
def wire_alerting_job(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Decode raw feed messages and maintain each vehicle's current alert in a single stream.

    Undecodable messages go to the dead-letter table, and invalid decoded rows are quarantined.
    The schema registry is reloaded for every micro-batch, so new schema versions need no restart.

    Returns:
        One row per vehicle that has raised an alert.
    """
    run = Run(spark, settings, "wire_alerting_job")
    tables = AlertTables(run)
    quarantine = _quarantine_table(run)
    dead_letters = KeyedTable(
        run.folder / "dead_letters", wire.DEAD_LETTER_SCHEMA, wire.MESSAGE_KEY
    )
    feed = F.when(F.col("topic") == schemas.LOCATION_TOPIC, feeds.POSITION_FEED).when(
        F.col("topic") == schemas.ENGINE_TOPIC, feeds.ENGINE_FEED
    )

    def decode(messages: DataFrame) -> DataFrame:
        fields = wire.FIX_FIELDS | wire.READING_FIELDS
        return wire.decode(messages.distinct(), run.inputs.writer_schemas(), fields)

    def process_batch(decoded_df: DataFrame, batch_id: int) -> None:
        dead_letters.upsert(wire.dead_letters(decoded_df), batch_id)
        feed_df = (
            decoded_df.where(F.isnull("reason"))
            .withColumn("feed", feed)
            .dropna(subset="feed")
        )
        quarantine.upsert(feeds.invalid_rows(feed_df), batch_id)
        changes = tables.promote(
            tables.detect(*feeds.split_feeds(feed_df), batch_id), batch_id
        )
        run.forward(
            "vehicle_alerts",
            wire.to_upsert_records(changes, run.settings.alert_schema_id),
        )

    run_stream(
        run,
        run.inputs.stream("wire_messages"),
        process_batch,
        replayable=True,
        prepare=decode,
    )
    return tables.current.read().drop("log_seq")


@job
def alert_detection_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Detect speed, temperature and rpm alerts in both feeds and write them to one history table.

    Returns:
        One row per alert, matching a batch run over all rows received so far.
    """
    run = Run(spark, settings, "alert_detection_stream")
    tables = AlertTables(run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.detect(*feeds.split_feeds(batch_df), batch_id)

    run_stream(run, run.inputs.both_streams(), process_batch, replayable=True)
    return tables.history.read()


@job
def sensor_alerts_stream(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Generate enriched temperature and rpm alerts from the engine feed in a stateless stream.

    Returns:
        One row per alert. A single reading can raise both alert types.
    """
    run = Run(spark, settings, "sensor_alerts_stream")
    readings = feeds.valid_readings(run.inputs.stream("vehicle_info"))
    enriched_table = AppendTable(
        run.folder / "enriched_alerts", schemas.ENRICHED_ALERT_SCHEMA
    )

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        enriched_table.append(enrich(alerts, run.inputs.description()), batch_id)

    run_stream(
        run,
        sensor_alerts(readings, run.settings.limits),
        process_batch,
        replayable=False,
    )
    return enriched_table.read()


def _quarantine_table(run: Run) -> KeyedTable:
    return KeyedTable(
        run.folder / "quarantine", feeds.QUARANTINE_SCHEMA, key=["feed", "log_seq"]
    )
