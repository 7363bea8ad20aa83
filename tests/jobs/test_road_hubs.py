"""Tests for shortest distances on highly connected road networks."""

import random

import pytest

from haulwatch.plans.roads import road_shortest_distances
from tests.support.tables import write_tables
from tests.support.verdicts import assert_job_result


def make_road_grid(num_roads: int, points_per_road: int) -> list[tuple]:
    """Build a grid of alternating east and north roads with uneven and duplicate km markers."""
    rng, roads = random.Random(num_roads), []
    for road_index in range(num_roads):
        grid_line, start = road_index // 2, rng.randrange(num_roads // 2)
        km_markers = sorted(rng.randrange(400) / 2 for _ in range(points_per_road))
        cells = [
            (grid_line, start + n) if road_index % 2 else (start + n, grid_line)
            for n in range(points_per_road)
        ]
        roads.append(
            (
                f"R{road_index}",
                [(km, y / 100, x / 100) for km, (y, x) in zip(km_markers, cells)],
            )
        )
    return roads


def with_hub(roads: list[tuple]) -> list[tuple]:
    """Route every third road through a shared hub, modifying ``roads`` in place."""
    for _, points in roads[::3]:
        points[len(points) // 2] = (points[len(points) // 2][0], -1.0, -1.0)
    return roads


def with_trunk(roads: list[tuple]) -> list[tuple]:
    """Return the roads plus a trunk road through all the points of every second road."""
    coordinates = [point[1:] for _, points in roads[::2] for point in points]
    return [
        *roads,
        (
            "trunk",
            [(n * 0.75, *coordinate) for n, coordinate in enumerate(coordinates)],
        ),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("by_joins", [False, True])
@pytest.mark.parametrize("shape", [with_hub, with_trunk])
def test_both_search_strategies_match_brute_force(
    spark, as_if_large, tmp_path, shape, by_joins
):
    isolated_road = ("lone", [(0.0, 80.0, 80.0)])
    roads = [*shape(make_road_grid(24, 8)), isolated_road]
    data_dir = write_tables(
        tmp_path / f"{shape.__name__}-{by_joins}", road_routes=roads
    )
    result_df = road_shortest_distances(as_if_large if by_joins else spark, data_dir)
    assert not result_df.isEmpty()
    assert_job_result(road_shortest_distances, result_df, data_dir)
