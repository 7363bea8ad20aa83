"""Tests for settings, declared schemas, ID ranges, and reading Kafka topic dumps."""

import json
from pathlib import Path

import pytest

from haulwatch import Endpoint, Settings, schemas
from haulwatch.plans.alert_log import alert_changelog
from haulwatch.plans.messages import wire_dead_letters
from haulwatch.sources import topics
from haulwatch.sources.inputs import Inputs
from haulwatch.sources.ranges import split_id_range
from haulwatch.streaming.alerting import telemetry_alerting_job
from tests.support import avro
from tests.support.awkward_fleet import REGISTRY
from tests.support.guarantees import ALERT_RECORD
from tests.support.tables import (
    create_dataframe,
    epoch_ms_to_datetime,
    collect_sorted_tuples,
    write_tables,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[2] / "examples" / "cluster.toml"


@pytest.fixture
def data_dir(spark, tmp_path):
    registry = [
        (schema_id, topic, 1, json.dumps(schema))
        for schema_id, (topic, schema) in REGISTRY.items()
    ]
    descriptions = [(1, "Alpha", "Kim", "AB123456C")]
    return write_tables(
        tmp_path / "data", wire_schemas=registry, vehicle_description=descriptions
    )


@pytest.fixture
def dump(spark, tmp_path):
    def dump(topic: str, values: list[bytes | None], key: bytes = b"1") -> Endpoint:
        records = [
            (key, value, topic, 0, offset, epoch_ms_to_datetime(offset))
            for offset, value in enumerate(values)
        ]
        create_dataframe(spark, topics.KAFKA_RECORD_SCHEMA, records).write.parquet(
            str(tmp_path / topic)
        )
        return Endpoint(path=str(tmp_path / topic), topic_dump=True)

    return dump


def make_framed_payload(schema_id: int, **fields: object) -> bytes:
    return avro.frame(schema_id, REGISTRY[schema_id][1], {"vehicle_id": 1, **fields})


def test_example_settings_read_secrets_from_environment(monkeypatch):
    source = Settings.from_file(EXAMPLE_CONFIG_PATH).source("vehicle_description")
    # These are dummy test credentials.
    monkeypatch.setenv("FLEET_DB_USER", "reader")
    monkeypatch.delenv("FLEET_DB_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="FLEET_DB_PASSWORD"):
        source.spark_options()
    monkeypatch.setenv("FLEET_DB_PASSWORD", "not-a-password")
    assert source.spark_options()["password"] == "not-a-password"
    assert "not-a-password" not in repr(source)


@pytest.mark.parametrize(
    "values, complaint",
    [
        (
            {"sources": {"vehicle_locations": Endpoint()}},
            "unknown sources: vehicle_locations",
        ),
        ({"sinks": {"alerts": Endpoint()}}, "unknown sinks: alerts"),
        ({"position_lateness_ms": -1}, "position_lateness_ms must be at least 0"),
        ({"snapshot_ranges": 0}, "snapshot_ranges must be at least 1"),
    ],
)
def test_invalid_settings_are_rejected(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**values)


def test_missing_source_error_includes_table_name():
    with pytest.raises(ValueError, match="no source for alert_log"):
        Settings().source("alert_log")


@pytest.mark.parametrize("file_format", ["json", "orc", "csv"])
def test_non_parquet_formats_are_read_with_declared_schema(
    spark, tmp_path, file_format
):
    rows = [(2**40, "Alpha", "Kim", "007")]
    path = str(tmp_path / "fleet")
    create_dataframe(
        spark, schemas.INPUT_SCHEMAS["vehicle_description"], rows
    ).write.save(path, file_format)
    settings = Settings(sources={"vehicle_description": Endpoint(file_format, path)})
    assert collect_sorted_tuples(Inputs(spark, settings).description()) == rows


def test_schema_check_fails_on_missing_column(spark, tmp_path):
    spark.range(1).toDF("log_seq").write.parquet(str(tmp_path / "vehicle_info.parquet"))
    with pytest.raises(ValueError, match="average_rpm:int"):
        Inputs(spark, str(tmp_path)).check_schema("vehicle_info")


@pytest.mark.parametrize(
    "lowest, highest", [(0, 149), (3, 3), (-2, 0), (-(2**63), 2**63 - 1)]
)
def test_id_ranges_cover_every_id_once(lowest, highest):
    ranges = split_id_range(lowest, highest, 5)
    starts = [start for _, start, _ in ranges]
    ends = [end for _, _, end in ranges]
    assert [*starts, highest + 1] == [lowest, *(end + 1 for end in ends)]
    for range_index, *bounds in ranges:
        assert {5 * (bound - lowest) // (highest - lowest + 1) for bound in bounds} == {
            range_index
        }


def test_streaming_job_reads_topic_records_and_writes_upserts(
    spark, tmp_path, data_dir, dump
):
    fixes = [
        make_framed_payload(11, ts=n * 3_600_000, location={"lat": 0, "lon": 2 * n})
        for n in range(2)
    ]
    reading = make_framed_payload(12, ts=5, engine_temperature=230, average_rpm=2000)
    # The malformed message is synthetic test data.
    sources = {
        "vehicle_location": dump("vehicle-location", [*fixes, b"noise"]),
        "vehicle_info": dump("vehicle-info", [reading]),
    }
    sink_path = str(tmp_path / "sent")
    settings = Settings(
        data_dir, sources, sinks={"vehicle_alerts": Endpoint(path=sink_path)}
    )

    alert = (1, "EXCESSIVE_SPEED", 222, 3_600_000)
    result = telemetry_alerting_job(spark, settings)
    assert collect_sorted_tuples(result) == [(*alert, "Alpha", "Kim", "AB123456C")]
    value = avro.frame(27, ALERT_RECORD, dict(zip(result.columns, alert)))
    assert collect_sorted_tuples(spark.read.parquet(sink_path)) == [
        (b'{"vehicle_id":1}', value)
    ]


def test_tombstone_deletes_alert_but_malformed_value_does_not(spark, data_dir, dump):
    alert = make_framed_payload(27, alert_type="EXCESSIVE_RPM", alert_value=8000, ts=5)
    source = dump(
        "vehicle-alerts", [alert, alert[:-1], alert, None], key=b'{"vehicle_id":1}'
    )
    changes_df = alert_changelog(spark, Settings(data_dir, {"alert_log": source}))
    assert collect_sorted_tuples(changes_df, "change_type", "new_value") == [
        ("delete", None),
        ("insert", 8000),
    ]


def test_undecodable_records_become_dead_letters(spark, data_dir, dump):
    # The malformed messages are synthetic test data.
    alert = make_framed_payload(27, alert_type="EXCESSIVE_RPM", alert_value=8000, ts=5)
    reading = make_framed_payload(12, ts=5, engine_temperature=230, average_rpm=2000)
    sources = {
        "alert_log": dump(
            "vehicle-alerts", [alert, alert[:-1], None], key=b'{"vehicle_id":1}'
        ),
        "vehicle_info": dump("vehicle-info", [reading, b"noise", None]),
    }
    settings = Settings(data_dir, sources)
    assert collect_sorted_tuples(
        wire_dead_letters(spark, settings), "topic", "reason"
    ) == [
        ("vehicle-alerts", "bad_record"),
        ("vehicle-info", "bad_frame"),
        ("vehicle-info", "null_payload"),
    ]
    assert collect_sorted_tuples(
        Inputs(spark, settings).dead_letters()[0], "payload"
    ) == [(alert[:-1],)]


def test_alerts_and_tombstones_with_malformed_key_become_dead_letters(
    spark, data_dir, dump
):
    # The malformed key is synthetic test data.
    alert = make_framed_payload(27, alert_type="EXCESSIVE_RPM", alert_value=8000, ts=5)
    settings = Settings(
        data_dir, {"alert_log": dump("vehicle-alerts", [alert, None], key=b"{")}
    )
    assert Inputs(spark, settings).table("alert_log").isEmpty()
    assert (
        collect_sorted_tuples(wire_dead_letters(spark, settings), "reason")
        == [("bad_key",)] * 2
    )
