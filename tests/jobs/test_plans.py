"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from haulwatch import tuning
from haulwatch.catalog import all_jobs
from haulwatch.session import fork_session

JOINING_JOBS = [
    "alerts_enriched_as_of",
    "fix_road_matching",
    "sensor_alerts_located",
    "vehicle_encounters",
    "watermark_delay_sweep",
]


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that explains a job, by default with no auto-broadcast and one hot key."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        tuning.SLICE_ROWS.name: "1000",
    }

    def plan(name: str, options: dict[str, str] = options) -> str:
        all_jobs()[name](fork_session(spark, options), sample_dir).explain("formatted")
        return capsys.readouterr().out

    return plan


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_vehicle_speed_uses_one_filtered_scan_and_one_shuffle_by_slice(plan):
    plan_text = plan("vehicle_speed")
    assert [
        parse_operators(plan_text).count(name)
        for name in ("Scan", "Exchange", "Window")
    ] == [1, 1, 1]
    assert re.search(r"hashpartitioning\(vehicle_id#\w+, _slice#", plan_text)
    assert "LessThanOrEqual(location.lat,90.0)" in plan_text
    assert "arrived_at" not in plan_text


def test_both_engine_rules_share_a_scan(plan):
    plan_text = plan("alerts_enriched", options={})
    assert plan_text.count("vehicle_info.parquet") == 1
    assert (
        "Or(GreaterThan(engine_temperature,210),GreaterThan(average_rpm,7500))"
        in plan_text
    )


def test_large_dimension_is_not_broadcast_and_hot_keys_are_salted(plan):
    plan_text = plan("alerts_enriched")
    assert parse_operators(plan_text).count("SortMergeJoin") == 1
    assert len(re.findall(r"hashpartitioning\(vehicle_id#\w+, _salts#", plan_text)) == 2


def test_nearest_road_point_selection_reuses_join_partitioning(plan):
    assert parse_operators(plan("fix_road_matching")).count("Exchange") == 2


@pytest.mark.parametrize("name", JOINING_JOBS)
def test_temporal_and_spatial_joins_avoid_cross_joins_and_python_udfs(plan, name):
    slow_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    assert slow_operators.isdisjoint(parse_operators(plan(name)))
