"""Serialization and deserialization of Kafka messages with text keys and framed Avro values."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import floor_div
from haulwatch.functions.frames import encode_frame, frame_body, frame_schema_id
from haulwatch.kernels.avro_reader import read_records
from haulwatch.kernels.avro_writer import write_records
from haulwatch.schemas import ATTRIBUTES, ENRICHED_ALERT_TOPIC

MAX_WRITER_SCHEMAS = 10_000
TOPIC_PARTITIONS = 3

# Paths of the fields to extract from each record, mapped to their Spark types.
FIX_FIELDS = {
    "vehicle_id": "bigint",
    "ts": "bigint",
    "location.lat": "double",
    "location.lon": "double",
}
READING_FIELDS = {
    "vehicle_id": "bigint",
    "ts": "bigint",
    "engine_temperature": "int",
    "average_rpm": "int",
}
ALERT_FIELDS = {"alert_type": "string", "alert_value": "int", "ts": "bigint"}
ENRICHED_FIELDS = {
    "vehicle_id": "bigint",
    **ALERT_FIELDS,
    **dict.fromkeys(ATTRIBUTES, "string"),
}
AVRO_TYPES = {"bigint": "long", "int": "int", "string": "string"}

DEAD_LETTER_SCHEMA = (
    "log_seq bigint, topic string, reason string, schema_id bigint, msg_key string, "
    "payload binary, arrived_at timestamp"
)
MESSAGE_KEY = ["topic", "log_seq"]


class WriterSchema(NamedTuple):
    """A schema registry entry."""

    schema_id: int
    topic: str
    schema_version: int
    definition: str


def load_writer_schemas(registry: DataFrame) -> list[WriterSchema]:
    """Collect the schema registry, enforcing a size limit because every decoding task needs it."""
    rows = registry.select(*WriterSchema._fields).take(MAX_WRITER_SCHEMAS + 1)
    if len(rows) > MAX_WRITER_SCHEMAS:
        raise ValueError(
            f"the schema registry has more than {MAX_WRITER_SCHEMAS} entries"
        )
    return [WriterSchema(*row) for row in rows]


def enriched_alert_schema(schema_id: int) -> WriterSchema:
    """Build the writer schema for enriched alerts encoded by :func:`encode_alert_payload`."""
    avro_types = {
        name: ["null", AVRO_TYPES[dtype]] for name, dtype in ENRICHED_FIELDS.items()
    }
    avro_types["vehicle_id"] = "long"
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in avro_types.items()
    ]
    record_schema = {"type": "record", "name": "EnrichedAlert", "fields": fields}
    return WriterSchema(schema_id, ENRICHED_ALERT_TOPIC, 1, json.dumps(record_schema))


def decode(
    messages: DataFrame, schemas: Sequence[WriterSchema], fields: Mapping[str, str]
) -> DataFrame:
    """Decode each message with its writer schema. Supports batch and streaming DataFrames.

    Adds ``schema_id``, ``schema_version``, a column for each of ``fields`` named after its last
    path segment, and a failure ``reason``, which is null if decoding succeeds.
    """
    definitions = {schema.schema_id: schema.definition for schema in schemas}
    widened_types = {
        path: "bigint" if dtype == "int" else dtype for path, dtype in fields.items()
    }
    ddl_fields = [
        "whole boolean",
        *(f"`{path}` {dtype}" for path, dtype in widened_types.items()),
    ]

    @F.arrow_udf(f"struct<{', '.join(ddl_fields)}>")
    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return read_records(schema_ids, bodies, definitions, widened_types)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    record = decode_avro.asNondeterministic()("schema_id", frame_body("payload"))
    schema_topic = _lookup_schema_attribute(schemas, "topic")
    reason = (
        F.when(F.isnull("payload"), "null_payload")
        .when(F.isnull("schema_id"), "bad_frame")
        .when(schema_topic.isNull(), "unknown_schema")
        .when(schema_topic != F.col("topic"), "wrong_topic")
        .when(~F.col("_record.whole"), "bad_record")
    )
    field_columns = {
        path.rpartition(".")[2]: F.when(
            F.isnull("reason"), F.col("_record")[path].try_cast(dtype)
        )
        for path, dtype in fields.items()
    }
    return (
        messages.withColumn("schema_id", frame_schema_id("payload"))
        .withColumn("_record", record)
        .withColumn("reason", reason)
        .withColumn(
            "schema_version",
            _lookup_schema_attribute(schemas, "schema_version").cast("int"),
        )
        .withColumns(field_columns)
        .drop("_record")
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with the failure reason and raw payload."""
    return decoded.where(F.isnotnull("reason")).select(
        "log_seq", "topic", "reason", "schema_id", "msg_key", "payload", "arrived_at"
    )


def message_key() -> Column:
    """Build the JSON message key used to upsert alerts by vehicle."""
    return F.to_json(F.struct("vehicle_id"))


def encode_alert_payload(schema_id: int, text_columns: Sequence[str] = ()) -> Column:
    """Encode an alert and any extra text columns as framed Avro, or a tombstone if ``deleted``."""

    @F.arrow_udf("binary")
    def encode_avro(records: pa.Array) -> pa.Array:
        return write_records(records, required=["vehicle_id"])

    body = encode_avro(F.struct("vehicle_id", *ALERT_FIELDS, *text_columns))
    return F.when(~F.col("deleted"), encode_frame(schema_id, body))


def to_upsert_records(
    changes: DataFrame, schema_id: int, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert alert table changes to ``key`` and ``value`` columns for Spark's Kafka sink."""
    return changes.select(
        message_key().cast("binary").alias("key"),
        encode_alert_payload(schema_id, text_columns).alias("value"),
    )


def topic_partition(num_partitions: int = TOPIC_PARTITIONS) -> Column:
    """Compute a vehicle's topic partition, distributing consecutive and strided ids evenly."""
    modulus = F.lit(num_partitions)
    rotation = F.pmod(F.hash(floor_div("vehicle_id", num_partitions)), modulus)
    return ((F.pmod("vehicle_id", modulus) + rotation) % modulus).cast("int")


def _lookup_schema_attribute(schemas: Sequence[WriterSchema], attribute: str) -> Column:
    """Look up a writer schema attribute by ``schema_id``, returning null for unregistered ids."""
    entries = [
        F.lit(item)
        for row in schemas
        for item in (row.schema_id, getattr(row, attribute))
    ]
    return F.try_element_at(
        F.create_map(*entries).cast("map<bigint, string>"), "schema_id"
    )
