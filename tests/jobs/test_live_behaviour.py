"""Small scenario tests for streaming behaviour across successive input batches."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from haulwatch import Endpoint, Settings
from haulwatch.plans.archive import location_archive_retention
from haulwatch.plans.dimension import dimension_upsert
from haulwatch.session import fork_session
from haulwatch.streaming.alerting import sensor_alerts_stream, telemetry_alerting_job
from haulwatch.streaming.cached_lookup import alert_enrichment_cached_stream
from haulwatch.streaming.presence import signal_loss_stream
from haulwatch.streaming.rules import run_rules
from haulwatch.streaming.speed import speed_late_repair
from haulwatch.streaming.traffic import feed_traffic_stream
from tests.support.awkward_fleet import HOUR, MINUTE
from tests.support.tables import (
    add_table_file,
    epoch_ms_to_datetime,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def spark(spark):
    return fork_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def settings(tmp_path):
    return Settings(str(tmp_path), output_dir=str(tmp_path / "out"))


def make_fix(log_seq: int, vehicle_id: int, ts: int, lon: float = 0.0) -> tuple:
    return log_seq, vehicle_id, (0.0, lon), ts, epoch_ms_to_datetime(ts)


def test_late_fix_retracts_current_alert_and_restores_previous(
    spark, tmp_path, settings
):
    overheat = (0, 1, 230, 2000, 5, epoch_ms_to_datetime(5))
    track = [make_fix(0, 1, 0), make_fix(1, 1, HOUR + 900, lon=2.0)]
    write_tables(tmp_path, vehicle_location=track, vehicle_info=[overheat])
    assert collect_sorted_tuples(
        telemetry_alerting_job(spark, settings), "alert_value"
    ) == [(222,)]

    # The late fix is in the same second as the first fix and shows that the vehicle never moved.
    add_table_file(tmp_path, "vehicle_location", [make_fix(2, 1, 500, lon=2.0)])
    assert collect_sorted_tuples(
        telemetry_alerting_job(spark, settings), "alert_value"
    ) == [(230,)]


def test_signal_gap_is_reported_while_still_open(spark, tmp_path, settings):
    def collect_gaps() -> list[tuple]:
        gaps_df = signal_loss_stream(spark, settings)
        return collect_sorted_tuples(
            gaps_df.selectExpr("vehicle_id", "unix_millis(back_at) AS back")
        )

    write_tables(
        tmp_path, vehicle_location=[make_fix(0, 1, 0), make_fix(1, 2, 30 * MINUTE)]
    )
    assert collect_gaps() == []
    add_table_file(tmp_path, "vehicle_location", [make_fix(2, 2, 31 * MINUTE)])
    assert collect_gaps() == [(1, None)]
    add_table_file(tmp_path, "vehicle_location", [make_fix(3, 1, 40 * MINUTE)])
    assert collect_gaps() == [(1, 40 * MINUTE)]


def test_late_events_split_shorten_or_remove_only_enclosing_gaps(
    spark, tmp_path, settings
):
    def ingest_and_collect_gaps(*minutes: int) -> list[tuple]:
        add_table_file(
            tmp_path,
            "vehicle_location",
            [make_fix(minute, 1, minute * MINUTE) for minute in minutes],
        )
        bounds = (
            f"unix_millis({column}) DIV {MINUTE} AS {column}"
            for column in ("silent_since", "back_at")
        )
        return collect_sorted_tuples(
            signal_loss_stream(spark, settings).selectExpr(*bounds)
        )

    write_tables(tmp_path)
    initial_gaps = [(100, 200), (200, 400), (400, 600), (600, 650)]
    assert ingest_and_collect_gaps(100, 200, 400, 600, 650) == initial_gaps
    revised_gaps = [
        (0, 100),
        (100, 140),
        (140, 200),
        (200, 400),
        (400, 590),
        (650, 900),
    ]
    assert ingest_and_collect_gaps(0, 140, 590, 625, 900) == revised_gaps
    assert ingest_and_collect_gaps(140, 910) == revised_gaps


def test_cache_entries_expire_individually_and_hits_skip_dimension_read(
    spark, tmp_path, settings
):
    def ingest_and_collect_hits(
        *lookups: tuple[int, int], **sources: Endpoint
    ) -> list[bool]:
        alerts = [
            (
                second,
                vehicle_id,
                ("EXCESSIVE_RPM", 8000, 0),
                epoch_ms_to_datetime(second * 1000),
            )
            for vehicle_id, second in lookups
        ]
        add_table_file(tmp_path, "alert_log", alerts)
        small_cache_settings = replace(settings, cache_rows=2, sources=sources)
        rows = collect_sorted_tuples(
            alert_enrichment_cached_stream(spark, small_cache_settings),
            "log_seq",
            "cache_hit",
        )
        return [hit for _, hit in rows[-len(lookups) :]]

    write_tables(tmp_path)
    missing_source = Endpoint(path=str(tmp_path / "gone"))
    assert ingest_and_collect_hits((3, 597), (2, 598), (1, 599)) == [False] * 3
    assert ingest_and_collect_hits(
        (1, 601), vehicle_description=missing_source, vehicle_requests=missing_source
    ) == [True]
    # Vehicle 3 was evicted because the cache was full.
    assert ingest_and_collect_hits((3, 602), (2, 603), (1, 1200)) == [
        False,
        True,
        False,
    ]


def test_date_loaded_in_two_batches_needs_no_repair(spark, tmp_path, settings):
    write_tables(
        tmp_path, vehicle_location=[make_fix(0, 1, 0), make_fix(1, 1, 2 * MINUTE)]
    )
    speed_late_repair(spark, settings)
    add_table_file(tmp_path, "vehicle_location", [make_fix(2, 1, MINUTE)])
    assert speed_late_repair(spark, settings).isEmpty()


def test_upsert_ignores_stale_request_in_later_run(spark, tmp_path, settings):
    for request_seq, driver in ((2, "Newer"), (1, "Older")):
        request = (
            request_seq,
            1,
            "Alpha",
            driver,
            "AB123456C",
            epoch_ms_to_datetime(request_seq),
        )
        data_dir = write_tables(tmp_path / driver, vehicle_requests=[request])
        result = dimension_upsert(spark, replace(settings, data_dir=data_dir))
    assert collect_sorted_tuples(result, "driver_name", "action") == [
        ("Newer", "unchanged")
    ]


def test_later_run_expires_dates_and_writes_only_changed_partitions(
    spark, tmp_path, settings
):
    hours = [1, 3 * 24 + 1, 3 * 24 + 20, 5 * 24]
    write_tables(
        tmp_path, vehicle_location=[make_fix(hour, 1, hour * HOUR) for hour in hours]
    )
    location_archive_retention(spark, settings)
    add_table_file(
        tmp_path, "vehicle_location", [make_fix(999, 1, (10 * 24 + 12) * HOUR)]
    )
    result = collect_sorted_tuples(location_archive_retention(spark, settings))
    assert [row[1:3] for row in result] == [(0, 1), (1, 1), (1, 0), (1, 0)]

    (second_version_dir,) = tmp_path.glob("out/*/archive/version=1")
    assert sorted(
        folder.name[-2:] for folder in second_version_dir.glob("arrival_date=*")
    ) == ["04", "11"]
    retired = json.loads((second_version_dir / "_manifest.json").read_text())["retired"]
    assert retired == [f"version=0/arrival_date=1970-01-{day}" for day in ("01", "04")]


def test_rows_dropped_by_watermark_are_reported(spark, tmp_path, settings):
    reading = (0, 1, 100, 2000, 5, epoch_ms_to_datetime(72 * HOUR))
    write_tables(
        tmp_path, vehicle_location=[make_fix(0, 1, 72 * HOUR)], vehicle_info=[reading]
    )
    feed_traffic_stream(spark, settings)
    add_table_file(tmp_path, "vehicle_location", [make_fix(1, 1, HOUR)])
    assert feed_traffic_stream(spark, settings).count() == 2
    reports = [
        json.loads(file.read_text()) for file in tmp_path.glob("out/*/_reports/0*.json")
    ]
    assert reports == [{"dropped_by_watermark": 1}]


def test_streaming_rules_are_defined_only_by_script(spark, tmp_path, settings):
    write_tables(tmp_path, vehicle_info=[(0, 1, 85, 8000, 5, epoch_ms_to_datetime(5))])
    script = """
        SET cold = 90;
        INSERT INTO vehicle_alerts SELECT log_seq, vehicle_id, 'COLD', engine_temperature, ts
        FROM vehicle_info WHERE engine_temperature < ${cold};
        SET cold = 0;
        INSERT INTO enriched_alerts SELECT *, 'any', 'nobody', 'none' FROM vehicle_alerts
    """
    alert = (0, 1, "COLD", 85, 5, "any", "nobody", "none", True)
    assert collect_sorted_tuples(run_rules(spark, settings, script)) == [alert]
    with pytest.raises(ValueError, match="not elsewhere"):
        run_rules(spark, settings, "INSERT INTO elsewhere SELECT 1")


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, settings):
    write_tables(tmp_path, vehicle_info=[(0, 1, 230, 2000, 5, epoch_ms_to_datetime(5))])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not any(
            tmp_path.glob(f"out/*/_consumers/*/checkpoint/commits/{batch_id}")
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        trigger_settings = replace(settings, trigger_interval="200 milliseconds")
        job_future = pool.submit(sensor_alerts_stream, spark, trigger_settings)
        try:
            wait_for_batch(0)
            add_table_file(
                tmp_path,
                "vehicle_info",
                [(1, 1, 100, 8000, 6, epoch_ms_to_datetime(6))],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(job_future.result(), "alert_value") == [
        (230,),
        (8000,),
    ]
