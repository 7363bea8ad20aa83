"""Tests for distance joins, graphs, stay detection and map matching against known results."""

import random
from itertools import pairwise

import pytest

from haulwatch import schemas
from haulwatch.operators import roads
from haulwatch.operators.graph import connected_components, shortest_distances
from haulwatch.operators.map_matching import match_tracks
from haulwatch.operators.proximity import CELL_COLUMN, Neighbourhood
from haulwatch.operators.stays import detect_stays
from tests.support.brute_force import haversine
from tests.support.tables import create_dataframe, collect_sorted_tuples

DEGREES_PER_KM = 1 / 111.19493


def make_scattered_points(seed: int) -> list[tuple]:
    """Generate (id, lat, lon) points near the North Pole, across the date line and in a dense cluster."""
    rng = random.Random(seed)
    points = [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(30)]
    for sign in [-1, 1] * 15:
        points.append((rng.random() / 30, sign * (180 - rng.random() / 50)))
    points += [(45 + rng.random() / 5e3, 3.0) for _ in range(30)]
    return [(point_id, *point) for point_id, point in enumerate(points)]


def neighbours_within_one_km(probe: tuple, targets: list[tuple]) -> list[int]:
    """Return the IDs of targets within 1 km of the probe, nearest first."""

    def distance_km(target: tuple) -> float:
        return haversine(*({"lat": lat, "lon": lon} for _, lat, lon in (probe, target)))

    return [
        target[0]
        for target in sorted(targets, key=distance_km)
        if distance_km(target) <= 1
    ]


@pytest.fixture(scope="module")
def sides(as_if_large):
    return (
        create_dataframe(
            as_if_large, "probe int, lat double, lon double", make_scattered_points(1)
        ),
        create_dataframe(
            as_if_large,
            "target int, to_lat double, to_lon double",
            make_scattered_points(2),
        ),
    )


def test_distance_join_returns_each_pair_exactly_once(sides):
    expected = [
        (probe[0], n)
        for probe in make_scattered_points(1)
        for n in neighbours_within_one_km(probe, make_scattered_points(2))
    ]
    assert collect_sorted_tuples(
        Neighbourhood(1).pairs(*sides), "probe", "target"
    ) == sorted(expected)


def test_nearest_neighbours_are_exact_in_dense_and_sparse_regions(sides):
    nearest_df = Neighbourhood(1).nearest(
        *sides, probe_key=["probe"], ties=["target"], count=2
    )
    assert collect_sorted_tuples(nearest_df, "probe", "rank", "target") == [
        (probe[0], rank, target)
        for probe in make_scattered_points(1)
        for rank, target in enumerate(
            neighbours_within_one_km(probe, make_scattered_points(2))[:2], 1
        )
    ]


def test_colocated_probes_are_spread_across_salt_buckets(as_if_large):
    probes = as_if_large.range(3_000).selectExpr(
        "id AS probe", "45d AS lat", "3d AS lon"
    )
    target = create_dataframe(
        as_if_large, "to_lat double, to_lon double", [(45.0, 3.0)]
    )
    bucket_counts = Neighbourhood(1).pairs(probes, target).groupBy(CELL_COLUMN).count()
    sizes = [size for (size,) in collect_sorted_tuples(bucket_counts, "count")]
    assert sum(sizes) == 3_000 and max(sizes) < 300


def test_connected_components_of_long_chain_and_star(as_if_large):
    chain = [(n, n + 1) for n in range(99)]
    star = [(500, n) for n in range(200, 250)]
    components = connected_components(
        create_dataframe(as_if_large, "a bigint, b bigint", chain + star)
    )
    expected = [(n, 0, 100) for n in range(100)] + [
        (n, 200, 51) for n in [*range(200, 250), 500]
    ]
    assert collect_sorted_tuples(components, "node", "component", "size") == expected


def test_shortest_distances_prefer_shorter_multi_hop_path_within_limit(spark):
    edges = [(n, n + 1, 1) for n in range(12)] + [(0, 9, 10), (0, -1, 0)]
    distances = shortest_distances(
        create_dataframe(spark, "a int, b int, length bigint", edges),
        create_dataframe(spark, "source int", [(0,), (0,)]),
        limit=10,
    )
    assert collect_sorted_tuples(distances, "node", "distance") == [
        (-1, 0),
        *((n, n) for n in range(11)),
    ]


def test_long_road_remains_connected_across_blocks(spark):
    last_index = 2 * roads.SEGMENTS_PER_BLOCK + 100
    routes = [
        ("long", [(n / 10, 0.0, n / 1000) for n in range(last_index + 1)]),
        ("spur", [(0.0, 0.0, last_index / 1000)]),
    ]
    points = roads.road_points(
        create_dataframe(spark, schemas.INPUT_SCHEMAS["road_routes"], routes)
    )
    junctions = roads.find_junctions(points)
    block_m = roads.SEGMENTS_PER_BLOCK * 100

    edges = roads.build_junction_edges(junctions, limit_m=block_m)
    assert collect_sorted_tuples(edges, "length") == [(10_000,), (block_m,), (block_m,)]
    boundaries = [0, roads.SEGMENTS_PER_BLOCK, 2 * roads.SEGMENTS_PER_BLOCK, last_index]
    exits = roads.find_adjacent_junctions(points, junctions).where("road = 'long'")
    assert collect_sorted_tuples(exits, "point_no", "exit_km") == [
        (1, 0.0),
        *(
            (n + 2, boundary / 10)
            for block in pairwise(boundaries)
            for n in range(*block)
            for boundary in block
        ),
    ]


def test_slow_vehicle_stay_anchors_propagate_across_slices(as_if_large):
    # At 15 m per minute, each stay has seven fixes regardless of slice boundaries.
    rows = [(n, 1, n * 60_000, n * 0.015 * DEGREES_PER_KM, 0.0) for n in range(140)]
    stays_df = detect_stays(
        create_dataframe(as_if_large, schemas.FIX_SCHEMA, rows),
        radius_km=0.1,
        min_ms=180_000,
    )
    assert collect_sorted_tuples(stays_df, "start_ts", "fixes") == [
        (n * 60_000, 7) for n in range(0, 140, 7)
    ]


def test_matches_noisy_track_through_junction_and_detour(spark):
    def make_road(name: str, points_km: list[tuple]) -> tuple:
        points_deg = [
            (north * DEGREES_PER_KM, east * DEGREES_PER_KM) for north, east in points_km
        ]
        return name, [(n / 2, *point) for n, point in enumerate(points_deg)]

    routes = [
        make_road("main", [(0, n / 2) for n in range(21)]),
        make_road("side", [(n / 2, 5) for n in range(21)]),
        make_road("service lane", [(0.03, 1 + n / 2) for n in range(5)]),
    ]
    # The fourth fix is closer to the unconnected lane than to the road, and the fifth is an outlier.
    track = [
        (0, 0.3),
        (0.004, 0.9),
        (-0.006, 1.5),
        (0.018, 2.1),
        (70, 70),
        (0, 3.3),
        (0, 4.6),
    ]
    track += [(0.4, 5), (1.2, 5.005), (2, 5.5), (3, 5.5), (4, 5), (5, 5)]
    fixes = [
        (n, 1, n * 30_000, north * DEGREES_PER_KM, east * DEGREES_PER_KM)
        for n, (north, east) in enumerate(track)
    ]
    path = match_tracks(
        create_dataframe(spark, schemas.FIX_SCHEMA, fixes),
        create_dataframe(spark, schemas.INPUT_SCHEMAS["road_routes"], routes),
    )
    steps = path.selectExpr(
        "step_no",
        "road",
        "entered_by",
        "round(from_km, 1) AS a",
        "round(to_km, 1) AS b",
        "fixes",
    )
    assert collect_sorted_tuples(steps) == [
        (1, "main", "start", 0.3, 4.6, 6),
        (2, "side", "junction", 0.4, 1.2, 2),
        (3, None, "detour", None, None, 2),
        (4, "side", "rejoin", 4.0, 5.0, 2),
    ]
