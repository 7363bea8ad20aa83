"""Convert Kafka records to input table rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.operators import feeds, wire

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
MAX_PARTITIONS = 2**16
# Input tables whose records are decoded on read.
DECODED_TABLES = ("vehicle_location", "vehicle_info", "alert_log")


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages without decoding the payload.

    ``log_seq`` is unique within a topic and increases within a partition, and so per vehicle.
    """
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("log_seq"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
    )


def table_from_records(
    table_name: str,
    records: DataFrame,
    load_registry: Callable[[], list[wire.WriterSchema]],
) -> DataFrame:
    """Convert Kafka records to the schema of an input table.

    An undecodable feed message becomes a row of nulls, which jobs then reject as invalid.
    In the alert log it is skipped instead, because a null alert is a tombstone.
    :func:`dead_letters` reports both cases.
    """
    messages = records_to_messages(records)
    match table_name:
        case "wire_messages":
            return messages
        case "index_messages":
            return messages.drop("msg_key").withColumn(
                "payload", F.col("payload").cast("string")
            )
        case "vehicle_location":
            return wire.decode(messages, load_registry(), wire.FIX_FIELDS).select(
                "log_seq", "vehicle_id", feeds.location(), "ts", "arrived_at"
            )
        case "vehicle_info":
            return wire.decode(messages, load_registry(), wire.READING_FIELDS).select(
                "log_seq",
                "vehicle_id",
                "engine_temperature",
                "average_rpm",
                "ts",
                "arrived_at",
            )
        case "alert_log":
            return _to_alert_log(
                wire.decode(messages, load_registry(), wire.ALERT_FIELDS)
            )
    raise ValueError(f"{table_name} cannot be read from a topic")


def dead_letters(
    table_name: str, records: DataFrame, registry: list[wire.WriterSchema]
) -> DataFrame:
    """Return an input table's rejected records with their rejection reasons and raw bytes.

    On the alert topic, an otherwise valid message whose key has no vehicle ID is a ``bad_key``.
    """
    decoded_df = wire.decode(records_to_messages(records), registry, fields={})
    if table_name == "alert_log":
        decoded_df = decoded_df.withColumn("reason", _alert_reject_reason())
    return wire.dead_letters(decoded_df)


def _vehicle_id_from_key() -> Column:
    return F.from_json("msg_key", "vehicle_id bigint").vehicle_id


def _alert_reject_reason() -> Column:
    decode_error = F.when(F.isnotnull("payload"), F.col("reason"))
    return F.coalesce(decode_error, F.when(_vehicle_id_from_key().isNull(), "bad_key"))


def _to_alert_log(decoded_df: DataFrame) -> DataFrame:
    alert = F.when(F.isnull("reason"), F.struct("alert_type", "alert_value", "ts"))
    return decoded_df.where(_alert_reject_reason().isNull()).select(
        "log_seq",
        _vehicle_id_from_key().alias("vehicle_id"),
        alert.alias("alert"),
        "arrived_at",
    )
