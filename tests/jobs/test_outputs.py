"""Tests for job side outputs and idempotent reruns."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulwatch import Settings
from haulwatch.catalog import all_jobs
from haulwatch.plans.alerting import telemetry_backfill_job
from haulwatch.relations_sql import WITH_RELATIONS
from tests.support import brute_force
from tests.support.awkward_fleet import make_edge_case_tables
from tests.support.tables import (
    Rows,
    Tables,
    assert_same_rows,
    collect_dicts,
    write_tables,
)


class Outputs:
    """Runs a job on the edge-case dataset and reads its output directory without Spark."""

    def __init__(self, spark, data_dir: str, output_dir: Path):
        self.spark, self.tables = spark, Tables(data_dir)
        self.settings = Settings(data_dir, output_dir=str(output_dir))
        self.folder = output_dir

    def run(self, name: str) -> Rows:
        return collect_dicts(all_jobs()[name](self.spark, self.settings))

    def files(self, pattern: str) -> list[Path]:
        return sorted(self.folder.glob(f"*/{pattern}"))

    def stored(self, table: str) -> Rows:
        files = self.files(f"{table}/**/part-*.parquet")
        return [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]

    def json(self, pattern: str) -> list[dict]:
        texts = (file.read_bytes() for file in self.files(pattern))
        return [json.loads(line) for text in texts for line in text.splitlines()]

    def count(self, relation: str) -> int:
        return len(self.tables.sql(f"{WITH_RELATIONS} SELECT 1 FROM {relation}"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def outputs(spark, data_dir, tmp_path):
    return Outputs(spark, data_dir, tmp_path)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name, second_action",
    [
        ("alert_documents", None),
        ("alerts_current_merge", "kept"),
        ("dimension_upsert", "unchanged"),
        ("location_archive_retention", None),
        ("location_documents", None),
        ("sensor_feed_ingest", None),
        ("sql_script_job", None),
        ("telemetry_backfill_job", None),
        ("vehicle_dimension_load", None),
        ("vehicle_dimension_seed", None),
    ],
)
def test_rerun_is_idempotent(outputs, name, second_action):
    expected = outputs.run(name)
    if second_action:
        expected = [row | {"action": second_action} for row in expected]
    assert_same_rows(outputs.run(name), expected)


def test_streaming_job_quarantines_invalid_rows_with_reasons(outputs):
    outputs.run("telemetry_alerting_job")
    quarantined = outputs.stored("quarantine")
    assert Counter(row["feed"] for row in quarantined) == {
        "vehicle_location": outputs.count("vehicle_location") - outputs.count("fixes"),
        "vehicle_info": outputs.count("vehicle_info") - outputs.count("readings"),
    }
    assert {row["reason"] for row in quarantined} == {
        "no_vehicle",
        "bad_ts",
        "bad_location",
    }


def test_every_fix_gets_a_speed_or_is_reported_late(outputs):
    speeds = outputs.run("vehicle_speed_stream")
    late_fixes = outputs.stored("late_fixes")
    assert len(speeds) + len(late_fixes) == outputs.count("fixes")
    assert outputs.json("_reports/[0-9]*.json") == [{"late_fixes": len(late_fixes)}]


def test_dead_letters_preserve_original_payload(outputs):
    outputs.run("wire_dead_letters")
    payload_by_seq = {
        row["log_seq"]: row["payload"]
        for row in outputs.tables.sql("FROM wire_messages")
    }
    dead_letters = outputs.stored("dead_letters")
    assert dead_letters and all(
        row["payload"] == payload_by_seq[row["log_seq"]] for row in dead_letters
    )


def test_exported_documents_preserve_all_fields_and_have_unique_ids(outputs):
    outputs.run("search_index_export")
    payload_by_seq = {
        row["log_seq"]: row["payload"]
        for row in outputs.tables.sql("FROM index_messages")
    }
    documents = outputs.json("indices/vehicle-location/*/part-*")
    assert len({document["_id"] for document in documents}) == len(documents) > 0
    for document in documents:
        assert document["_source"] == json.loads(payload_by_seq[document["log_seq"]])
    mapping = json.loads(
        outputs.files("indices/vehicle-location/_mapping.json")[0].read_text()
    )
    field_types = {
        name: field["type"] for name, field in mapping["mappings"]["properties"].items()
    }
    assert field_types == {
        "vehicle_id": "keyword",
        "ts": "date",
        "location": "geo_point",
    }
    malformed_count = len(outputs.stored("malformed"))
    assert outputs.json("_reports/[0-9]*.json") == [
        {"malformed_messages": malformed_count}
    ]


def test_messages_are_in_log_order_within_each_partition(outputs):
    outputs.run("alert_messages_encode")
    for partition in range(3):
        log_seqs = [
            row["log_seq"]
            for row in outputs.stored(f"messages/*/log_partition={partition}")
        ]
        assert log_seqs and log_seqs == sorted(log_seqs)


def test_archive_contains_exactly_the_unexpired_rows(outputs):
    daily_counts = outputs.run("location_archive_retention")
    partitions = {
        folder.name for folder in outputs.files("archive/version=0/arrival_date=*")
    }
    assert partitions == {
        f"arrival_date={row['arrival_date']}"
        for row in daily_counts
        if row["kept_rows"]
    }
    assert len(outputs.stored("archive")) == sum(
        row["kept_rows"] for row in daily_counts
    )
    assert any(row["expired_rows"] for row in daily_counts)


def test_merged_network_round_trips_through_road_files(outputs):
    merged = outputs.run("road_sources_merge")
    written = [
        {"road": road, "point_no": point_no, **point}
        for line in outputs.json("network/*/part-*")
        for road, points in brute_force.parse_road_file(json.dumps(line)).items()
        for point_no, point in enumerate(points, 1)
    ]
    assert_same_rows(
        written, [brute_force.select_fields(row, *written[0]) for row in merged]
    )
    problems = {row["problem"] for row in outputs.stored("unreadable_files")}
    assert problems == {"no_body", "not_object", "wrong_shape"}


def test_speed_view_can_be_queried_in_sql(outputs):
    speeds = outputs.run("vehicle_speed")
    assert outputs.spark.sql("SELECT count(*) FROM vehicle_speed").first()[0] == len(
        speeds
    )
