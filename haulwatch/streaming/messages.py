"""Streaming jobs that write messages to tables and search indices exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import strict_json as json
from haulwatch.functions.clock import epoch_second, event_time
from haulwatch.operators import documents, wire
from haulwatch.run import Run
from haulwatch.schemas import LOCATION_TOPIC
from haulwatch.settings import Settings
from haulwatch.sinks.search_index import SearchIndex
from haulwatch.sinks.tables import AppendTable, KeyedTable
from haulwatch.streaming.runner import run_stream

POSITION_SCHEMA = (
    "log_seq bigint, schema_id bigint, vehicle_id bigint, lat double, lon double, ts bigint, "
    "event_time timestamp, epoch_second bigint"
)
OUTCOME_SCHEMA = "log_seq bigint, topic string, outcome string"


@job
def location_feed_ingest(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Decode the framed position stream into a typed table with event time.

    Values are stored unmodified. Messages that fail to decode go to a dead-letter table. The schema
    registry is read for every micro-batch, so a new schema version needs no restart.

    Returns:
        One row per decodable message. ``event_time`` is null if the timestamp is invalid.
    """
    run = Run(spark, settings, "location_feed_ingest")
    position_table = AppendTable(run.folder / "positions", POSITION_SCHEMA)
    dead_letter_table = KeyedTable(
        run.folder / "dead_letters", wire.DEAD_LETTER_SCHEMA, wire.MESSAGE_KEY
    )

    def decode(messages: DataFrame) -> DataFrame:
        return wire.decode(
            messages.distinct(), run.inputs.writer_schemas(), wire.FIX_FIELDS
        )

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        dead_letter_table.upsert(wire.dead_letters(decoded), batch_id)
        new_positions = position_table.unseen(
            decoded.where(F.isnull("reason")), batch_id
        )
        time_cols = {"event_time": event_time("ts"), "epoch_second": epoch_second("ts")}
        position_table.append(new_positions.withColumns(time_cols), batch_id)

    stream = run.inputs.stream("wire_messages").where(F.col("topic") == LOCATION_TOPIC)
    run_stream(run, stream, process_batch, replayable=True, prepare=decode)
    return position_table.read()


@job
def search_index_export(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Stream enriched alerts and positions into one search index per topic.

    Null payloads are ignored; malformed messages are quarantined and counted. Each topic's
    documents are also forwarded to the sink of the same name, if one is configured.

    Returns:
        One row per stored document, with its index, vehicle, event time and coordinates.
    """
    run = Run(spark, settings, "search_index_export")
    folder = run.folder / "indices"
    indices = {topic: SearchIndex(folder, topic) for topic in documents.INDEXED_TOPICS}
    outcome_table = AppendTable(run.folder / "outcomes", OUTCOME_SCHEMA)
    malformed_table = AppendTable(
        run.folder / "malformed", f"{OUTCOME_SCHEMA}, payload string"
    )

    def validate(messages: DataFrame) -> DataFrame:
        return documents.vet_messages(messages.distinct()).drop("document")

    def process_batch(validated: DataFrame, batch_id: int) -> None:
        new_messages = outcome_table.unseen(validated, batch_id, wire.MESSAGE_KEY)
        dropped = malformed_table.append(
            new_messages.where(documents.is_dropped()), batch_id
        )
        run.report(batch_id, malformed_messages=dropped.count())
        for topic, index in indices.items():
            accepted = documents.message_documents(new_messages, topic)
            index.append(accepted, batch_id)
            run.forward(topic, accepted)
        outcome_table.append(new_messages, batch_id)

    run_stream(
        run,
        run.inputs.stream("index_messages"),
        process_batch,
        replayable=True,
        prepare=validate,
    )
    first_df, second_df = (
        _read_indexed_documents(index, topic) for topic, index in indices.items()
    )
    return first_df.unionByName(second_df)


def _read_indexed_documents(index: SearchIndex, topic: str) -> DataFrame:
    parsed = json.parse_json_object(index.lines(), "value", "line")
    coordinates = (
        documents.coordinates()
        if topic == LOCATION_TOPIC
        else [F.lit(None).cast("double")] * 2
    )
    raw_vehicle_id = F.get_json_object("value", "$._source.vehicle_id")
    return parsed.withColumn("document", json.get_field("line", "$._source")).select(
        json.get_field("line", "$.log_seq").cast("bigint").alias("log_seq"),
        F.lit(topic).alias("index_name"),
        documents.vehicle_keyword(raw_vehicle_id).alias("vehicle_id"),
        event_time(json.as_integer(json.get_field("document", "$.ts"))).alias(
            "event_time"
        ),
        *(value.alias(name) for name, value in zip(("lat", "lon"), coordinates)),
    )
