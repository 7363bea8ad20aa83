"""Decoding captured messages and encoding alerts as messages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import is_true
from haulwatch.functions.clock import utc_date
from haulwatch.operators import wire
from haulwatch.operators.alerts import flatten_alert_log
from haulwatch.run import Run
from haulwatch.schemas import ENGINE_TOPIC
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import cached
from haulwatch.sources.inputs import Inputs


@job
def sensor_feed_ingest(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Load captured engine messages of every schema version into one typed table.

    Messages that fail to decode go to a dead-letter table. ``key_matches`` exposes producers that
    send a reading under another vehicle's key, and so to the wrong partition.

    Returns:
        One row per decodable message, with its values unmodified.
    """
    run = Run(spark, settings, "sensor_feed_ingest")
    messages = (
        run.inputs.table("wire_messages")
        .where(F.col("topic") == ENGINE_TOPIC)
        .distinct()
    )
    key_matches = is_true(F.col("msg_key") == F.col("vehicle_id").cast("string"))
    with cached(
        wire.decode(messages, run.inputs.writer_schemas(), wire.READING_FIELDS)
    ) as decoded:
        run.snapshot("dead_letters").replace(wire.dead_letters(decoded))
        readings = decoded.where(F.isnull("reason")).select(
            "log_seq",
            "schema_version",
            "vehicle_id",
            "engine_temperature",
            "average_rpm",
            "ts",
            key_matches.alias("key_matches"),
        )
        return run.snapshot("readings").replace(readings)


@job
def wire_dead_letters(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """List undecodable messages with the failure reason, so that their producers can be fixed.

    Covers the captured messages, plus the feeds and the alert log when they are read from
    topics. The stored table also keeps each message's raw payload.

    Returns:
        One row per invalid message. Its ``reason`` is the first match among ``null_payload``,
        ``bad_frame``, ``unknown_schema``, ``wrong_topic`` and ``bad_record``. On the alert topic a
        null payload is a valid tombstone, and a key without a vehicle id is a ``bad_key``.
    """
    run = Run(spark, settings, "wire_dead_letters")
    decoded = wire.decode(
        run.inputs.table("wire_messages"), run.inputs.writer_schemas(), fields={}
    )
    invalid = reduce(
        DataFrame.unionByName, run.inputs.dead_letters(), wire.dead_letters(decoded)
    )
    stored = run.snapshot("dead_letters").replace(invalid.distinct())
    return stored.select(
        "log_seq",
        "topic",
        "reason",
        "schema_id",
        F.length("payload").alias("payload_bytes"),
    )


@job
def schema_version_usage(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count daily messages and senders per schema version, to show when a version can be retired.

    Returns:
        One row per topic, version and arrival date with a decodable message.
    """
    inputs = Inputs(spark, settings)
    return (
        wire.decode(
            inputs.table("wire_messages").distinct(), inputs.writer_schemas(), fields={}
        )
        .where(F.isnull("reason"))
        .groupBy(
            "topic", "schema_version", utc_date("arrived_at").alias("arrival_date")
        )
        .agg(
            F.count("*").alias("messages"), F.count_distinct("msg_key").alias("senders")
        )
    )


@job
def alert_messages_encode(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Publish the alert log as upsert messages with a JSON key and a framed Avro value.

    Each topic partition is a directory written by multiple tasks. Reading its files in filename
    order yields its messages in log order.

    Returns:
        One row per message, with its key, partition and hex-encoded value. Deletes are encoded as
        tombstones (null values).
    """
    run = Run(spark, settings, "alert_messages_encode")
    sort_keys = ["log_partition", "log_seq"]
    messages = (
        flatten_alert_log(run.inputs.table("alert_log"))
        .withColumn("log_partition", wire.topic_partition())
        .repartitionByRange(*sort_keys)
        .select(
            *sort_keys,
            wire.message_key().alias("msg_key"),
            wire.encode_alert_payload(run.settings.alert_schema_id).alias("payload"),
        )
        .sortWithinPartitions(*sort_keys)
    )
    stored = run.snapshot("messages").replace(messages, partition_by=["log_partition"])
    return stored.select(
        "log_seq", "msg_key", F.hex("payload").alias("payload_hex"), "log_partition"
    )
