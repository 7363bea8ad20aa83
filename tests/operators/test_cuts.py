"""Tests that slicing does not affect stay detection, track simplification or map matching."""

import math
import random
import re

import pytest

from haulwatch import schemas
from haulwatch.operators import map_matching, stays
from haulwatch.operators.map_matching import match_tracks
from haulwatch.operators.thinning import simplify
from tests.support.tables import create_dataframe, collect_sorted_tuples

DEGREES_PER_KM = 1 / 111.19493
EQUATOR_TRACK_EXPRS = ("id log_seq", "7L vehicle_id", "id * 100 ts", "0D lat")


def road(name: str, start: tuple, end: tuple) -> tuple:
    """Build a straight road between two (north, east) offsets in km, with a point every 0.5 km."""
    steps = round(2 * math.dist(start, end))
    points_km = (
        [a + (b - a) * n / steps for a, b in zip(start, end)] for n in range(steps + 1)
    )
    return name, [
        (n / 2, *(km * DEGREES_PER_KM for km in point))
        for n, point in enumerate(points_km)
    ]


def make_track(
    vehicle_id: int, points_km: list[tuple], interval_ms: int
) -> list[tuple]:
    return [
        (
            1000 * vehicle_id + n,
            vehicle_id,
            n * interval_ms,
            north * DEGREES_PER_KM,
            east * DEGREES_PER_KM,
        )
        for n, (north, east) in enumerate(points_km)
    ]


def test_stay_detection_converges_in_two_passes_on_long_steady_track(
    spark, monkeypatch
):
    # Fixes are sampled at 10 Hz, 3 m apart, so every 34th is an anchor. The vehicle stops at the end.
    lon_expr = f"least(id, 297000) * 0.003D * {DEGREES_PER_KM}D lon"
    fixes = spark.range(300_000).selectExpr(*EQUATOR_TRACK_EXPRS, lon_expr)
    calls = []
    original_next_guesses = stays._next_guesses
    monkeypatch.setattr(
        stays,
        "_next_guesses",
        lambda *args: calls.append(1) or original_next_guesses(*args),
    )
    anchor = 297_000 // 34 * 34
    stays_df = stays.detect_stays(fixes, radius_km=0.1, min_ms=180_000)
    assert collect_sorted_tuples(stays_df, "start_ts", "fixes") == [
        (anchor * 100, 300_000 - anchor)
    ]
    assert len(calls) == 2


def test_simplify_reduces_long_straight_track_to_endpoints(spark):
    simplified_df = simplify(
        spark.range(200_000).selectExpr(*EQUATOR_TRACK_EXPRS, "id * 2e-5 lon"), 0.1
    )
    assert collect_sorted_tuples(simplified_df, "log_seq") == [(0,), (199_999,)]


def test_simplify_is_unaffected_by_slicing(spark, as_if_large):
    rng = random.Random(1)
    winding_track = make_track(
        1, [(math.sin(n / 20) + rng.gauss(0, 0.02), n / 10) for n in range(120)], 5000
    )
    sliced_df, unsliced_df = (
        simplify(create_dataframe(session, schemas.FIX_SCHEMA, winding_track), 0.1)
        for session in (as_if_large, spark)
    )
    assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(unsliced_df)


@pytest.mark.side_by_side
@pytest.mark.parametrize("is_cut", [False, True])
def test_matched_path_is_connected(spark, as_if_large, is_cut):
    routes = [
        road("main", (0, 0), (0, 16)),
        road("unconnected lane", (0.03, 1), (0.03, 15)),
    ]
    # Fixes alongside the unconnected lane are slightly closer to it than to the main road.
    fixes = make_track(
        1, [(0.0151 if 10 < n < 150 else 0, n / 10) for n in range(160)], 4000
    )
    for length in (2, 8):
        north = 100 * length
        corners = [(north, 0), (north, 3), (north + length, 3), (north + length, 6)]
        routes += [
            road(f"{prefix}{length}", *endpoints)
            for prefix, *endpoints in zip("ABC", corners, corners[1:])
        ]
        points_km = [
            (north, 2),
            (north, 2.7),
            (north + length, 3.3),
            (north + length, 4),
        ]
        fixes += make_track(length, points_km, 400_000)

    session = as_if_large if is_cut else spark
    path = match_tracks(
        create_dataframe(session, schemas.FIX_SCHEMA, fixes),
        create_dataframe(session, schemas.INPUT_SCHEMAS["road_routes"], routes),
    )
    assert collect_sorted_tuples(
        path, "vehicle_id", "step_no", "road", "entered_by", "fixes"
    ) == [
        (1, 1, "main", "start", 160),
        *(
            (2, 1, "A2", "start", 2),
            (2, 2, "B2", "junction", 0),
            (2, 3, "C2", "junction", 2),
        ),
        *(
            (8, 1, "A8", "start", 2),
            (8, 2, "B8", "junction", 0),
            (8, 3, "C8", "junction", 2),
        ),
    ]


def test_segment_exits_are_not_broadcast(spark, monkeypatch, capsys):
    original_stage = map_matching.stage

    def explain_and_stage(df):
        if "left_km" in df.columns:
            df.explain()
        return original_stage(df)

    monkeypatch.setattr(map_matching, "stage", explain_and_stage)
    routes = [road("A", (0, 0), (0, 3)), road("B", (0, 3), (3, 3))]
    path = match_tracks(
        create_dataframe(
            spark, schemas.FIX_SCHEMA, make_track(1, [(0, 2), (1, 3)], 100_000)
        ),
        create_dataframe(spark, schemas.INPUT_SCHEMAS["road_routes"], routes),
    )
    assert collect_sorted_tuples(path, "road", "entered_by") == [
        ("A", "start"),
        ("B", "junction"),
    ]
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"] * 2
