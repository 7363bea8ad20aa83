"""Unit tests for speed calculation and alert rules."""

import pytest

from haulwatch import AlertLimits, schemas
from haulwatch.operators import alerts
from haulwatch.operators.speed import build_speed_table
from tests.support.tables import create_dataframe, collect_sorted_tuples

KM_PER_DEGREE = 111.19493
READING_SCHEMA = "log_seq bigint, vehicle_id bigint, ts bigint, engine_temperature int, average_rpm int"


@pytest.mark.parametrize(
    "first, second, expected",
    [
        pytest.param(
            (0, 0.0), (3_600_000, 1.0), KM_PER_DEGREE, id="a degree in an hour"
        ),
        pytest.param((0, 5.0), (9_000, 5.0), 0, id="standing"),
        pytest.param((100, 0.0), (500, 1.0), None, id="within one second"),
        pytest.param(
            (900, 0.0), (1_100, 1.0), KM_PER_DEGREE * 3600, id="whole seconds count"
        ),
        pytest.param((0, 0.0), (3_600_000, 180.0), KM_PER_DEGREE * 180, id="antipodes"),
    ],
)
def test_speed_between_two_fixes(spark, first, second, expected):
    # The GPS fixes arrive out of order.
    rows = [(seq, 1, ts, 0.0, lon) for seq, (ts, lon) in enumerate([second, first])]
    speeds = collect_sorted_tuples(
        build_speed_table(create_dataframe(spark, schemas.FIX_SCHEMA, rows)),
        "ts",
        "prev_ts",
        "speed_kmh",
    )
    assert speeds == [
        (first[0], None, 0),
        (second[0], first[0], pytest.approx(expected)),
    ]


def test_speed_above_limit_raises_alert_with_truncated_value(spark):
    rows = [(seq, 1, 0, speed) for seq, speed in enumerate([None, 120.0, 120.4, 130.9])]
    speeds = create_dataframe(
        spark, "log_seq bigint, vehicle_id bigint, ts bigint, speed_kmh double", rows
    )
    alerts_df = alerts.speed_alerts(speeds, AlertLimits())
    assert collect_sorted_tuples(alerts_df, "log_seq", "alert_value") == [
        (2, 120),
        (3, 130),
    ]


def test_reading_raises_one_alert_per_exceeded_limit(spark):
    measurements = [(210, 7500), (None, None), (211, None), (80, 7501), (999, 65535)]
    readings = create_dataframe(
        spark,
        READING_SCHEMA,
        [(seq, 1, 0, *pair) for seq, pair in enumerate(measurements)],
    )
    alerts_df = alerts.sensor_alerts(readings, AlertLimits())
    assert collect_sorted_tuples(alerts_df, "log_seq", "alert_type", "alert_value") == [
        (2, "ENGINE_OVERHEAT", 211),
        (3, "EXCESSIVE_RPM", 7501),
        (4, "ENGINE_OVERHEAT", 999),
        (4, "EXCESSIVE_RPM", 65535),
    ]


def test_alert_limits_are_configurable(spark):
    readings = create_dataframe(spark, READING_SCHEMA, [(0, 1, 0, 200, 8000)])
    alerts_df = alerts.sensor_alerts(
        readings, AlertLimits(engine_temperature=190, average_rpm=8000)
    )
    assert collect_sorted_tuples(alerts_df, "alert_type") == [("ENGINE_OVERHEAT",)]


def test_current_alerts_returns_latest_per_vehicle_across_types(spark):
    history = [
        (0, 1, "ENGINE_OVERHEAT", 215, 20),
        (1, 1, "EXCESSIVE_SPEED", 150, 10),
        (2, 2, "EXCESSIVE_RPM", 8000, 5),
        (3, 2, "ENGINE_OVERHEAT", 9999, 5),
    ]
    current_df = alerts.current_alerts(
        create_dataframe(spark, schemas.ALERT_SCHEMA, history)
    )
    assert collect_sorted_tuples(current_df) == [history[0], history[2]]


def test_enrich_keeps_alerts_without_vehicle_description(spark):
    descriptions = [(1, "Alpha", "Kim", "AB123456C")]
    enriched_df = alerts.enrich(
        create_dataframe(spark, "vehicle_id bigint", [(1,), (999,)]),
        create_dataframe(
            spark, schemas.INPUT_SCHEMAS["vehicle_description"], descriptions
        ),
    )
    assert collect_sorted_tuples(enriched_df) == [
        *descriptions,
        (999, None, None, None),
    ]
