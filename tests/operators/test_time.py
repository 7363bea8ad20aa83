"""Window boundary tests for temporal joins, sessionization, late data and throttling."""

import pytest
from pyspark.sql import functions as F
from haulwatch.operators.series import Series
from haulwatch.operators.sessions import sessions
from haulwatch.operators.throttle import throttle
from haulwatch.operators.time_joins import as_of_join, closest, add_trailing_aggregates
from tests.support.tables import create_dataframe, collect_sorted_tuples


@pytest.fixture(scope="module")
def at_times(spark):
    def make_events(*timestamps, key=1):
        rows = [(key, seq, ts) for seq, ts in enumerate(timestamps)]
        return create_dataframe(spark, "key int, log_seq bigint, ts bigint", rows)

    return make_events


def event_seq():
    return [F.col("log_seq").alias("event")]


def test_as_of_join_matches_latest_event_at_or_before_probe(at_times):
    events = at_times(10, 20, 20).union(at_times(1, key=2))
    joined_df = as_of_join(at_times(9, 10, 19, 20, 999), events, ["key"], event_seq())
    assert collect_sorted_tuples(joined_df, "ts", "event") == [
        (9, None),
        (10, 0),
        (19, 0),
        (20, 2),
        (999, 2),
    ]


def test_closest_prefers_earlier_event_on_tie(at_times):
    probes = at_times(4, 5, 15, 16, 25, 26)
    events = at_times(10, 10, 20, 20)
    joined_df = closest(probes, events, ["key"], event_seq(), within_ms=5)
    expected = [(4, None), (5, 0), (15, 0), (16, 2), (25, 2), (26, None)]
    assert collect_sorted_tuples(joined_df, "ts", "event") == expected


def test_trailing_aggregate_window_bounds_are_inclusive(at_times):
    timestamps = [0, 1, 7, 7, 8, 15, 16, 17, 24, 40]
    totals = add_trailing_aggregates(
        at_times(*range(50)),
        at_times(*timestamps),
        ["key"],
        ages_ms=(1, 9),
        total=(F.sum, "ts"),
    )
    windows = {
        probe_ts: [ts for ts in timestamps if 1 <= probe_ts - ts <= 9]
        for probe_ts in range(50)
    }
    expected = [
        (probe_ts, sum(window) if window else None)
        for probe_ts, window in windows.items()
    ]
    assert collect_sorted_tuples(totals, "ts", "total") == expected


def test_session_ends_only_when_gap_is_exceeded(at_times):
    sessions_df = sessions(
        at_times(0, 10, 20, 31, 31), ["key"], 10, {"rows": (F.sum, F.lit(1))}
    )
    assert collect_sorted_tuples(sessions_df) == [(1, 1, 0, 20, 3), (1, 2, 31, 31, 2)]


def test_late_event_merges_existing_sessions(at_times):
    aggregations = {"rows": (F.sum, F.lit(1))}
    existing_sessions = sessions(at_times(0, 20), ["key"], 10, aggregations)
    assert collect_sorted_tuples(
        sessions(at_times(10), ["key"], 10, aggregations, existing_sessions)
    ) == [(1, 1, 0, 20, 3)]


@pytest.mark.parametrize("pause", [7, 100])
def test_throttle_maintains_interval_across_slices(as_if_large, pause):
    df = as_if_large.range(400).selectExpr("1 AS key", "id AS log_seq", "id AS at")
    throttled_df = throttle(Series.of(df, ["key"], ["at", "log_seq"]), pause)
    assert collect_sorted_tuples(throttled_df, "at") == [
        (ts,) for ts in range(0, 400, pause)
    ]
