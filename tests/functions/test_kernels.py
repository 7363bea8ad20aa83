"""Tests for array kernels against reference implementations, on generated input without Spark."""

import json
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from haulwatch.kernels.components import label_components
from haulwatch.kernels.pacing import pick_paced, ways_through
from haulwatch.kernels.slices import SLICE_START_COLUMN, apply_to_whole_slices
from haulwatch.kernels.thinning import thin_tracks
from tests.support import avro
from tests.support.guarantees import ALERT_RECORD, find_max_interpolation_error

deterministic = settings(deadline=None, derandomize=True, database=None)

FIELDS = {
    "vehicle_id": "bigint",
    "alert_type": "string",
    "alert_value": "bigint",
    "ts": "bigint",
}
ALERT_TYPE = pa.struct(zip(FIELDS, [pa.int64(), pa.string(), pa.int32(), pa.int64()]))
longs = st.integers(-(2**63), 2**63 - 1)
alerts = st.fixed_dictionaries(
    {
        "vehicle_id": longs,
        "alert_type": st.none() | st.text(max_size=80),
        "alert_value": st.none() | st.integers(-(2**31), 2**31 - 1),
        "ts": st.none() | longs,
    }
)


@st.composite
def damaged_bodies(draw: st.DrawFn) -> bytes:
    """Generate an Avro-encoded alert with some bytes replaced by random ones."""
    body = avro.encode(ALERT_RECORD, draw(alerts))
    start = draw(st.integers(0, len(body)))
    return (
        body[:start]
        + draw(st.binary(max_size=12))
        + body[start + draw(st.integers(0, 3)) :]
    )


@deterministic
@given(st.lists(st.integers(1, 9), min_size=1), st.integers(1, 12))
def test_slices_are_not_split_at_batch_boundaries(sizes, batch_rows):
    slice_start_flags = [index == 0 for size in sizes for index in range(size)]
    rows = pa.table(
        {"n": range(len(slice_start_flags)), SLICE_START_COLUMN: slice_start_flags}
    )

    def check_slice_start(table: pa.Table) -> pa.Table:
        assert table[SLICE_START_COLUMN][0].as_py()
        return table

    assert (
        pa.Table.from_batches(
            apply_to_whole_slices(check_slice_start, rows.to_batches(batch_rows))
        )
        == rows
    )


@deterministic
@given(st.lists(st.integers(0, 12), min_size=1), st.integers(1, 12))
def test_suppressed_rows_do_not_extend_cooldown_for_any_batch_size(gaps, batch_rows):
    def throttle(times: list[int]) -> list[int]:
        emitted = []
        for time in times:
            if not emitted or time >= emitted[-1] + 10:
                emitted.append(time)
        return emitted

    times = list(accumulate(gaps))
    slice_start_flags = [index == 0 for index in range(len(times))]
    rows = pa.table(
        {
            "at": times,
            "enters": pa.nulls(len(times), pa.bool_()),
            SLICE_START_COLUMN: slice_start_flags,
        }
    )
    batches = pa.concat_tables([rows, rows]).combine_chunks().to_batches(batch_rows)
    assert (
        pa.Table.from_batches(pick_paced(batches, 10))["at"].to_pylist()
        == throttle(times) * 2
    )

    transitions = pa.Table.from_batches(ways_through(batches, 10)).to_pylist()
    entry_times = sorted(
        {b for a, b in pairwise([times[0], *times]) if a < times[0] + 10}
    )
    expected = [
        (entry, throttle(times[times.index(entry) :])[-1] + 10) for entry in entry_times
    ]
    assert [(row["at"], row["free_at"]) for row in transitions] == expected * 2


@deterministic
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_root_is_min_node_of_connected_component(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    (labels,) = label_components(
        [pa.record_batch(list(map(list, zip(*edges))), ["a", "b"])]
    )
    roots = {row["node"]: row["root"] for row in labels.to_pylist()}
    assert roots == {node: min(component) for node, component in components.items()}


def test_long_regular_zigzag_is_simplified_within_tolerance():
    track = [
        {
            "ts": n * 1000,
            "lat": abs(n % 20 - 10) * 0.002,
            "lon": n * 0.001,
            SLICE_START_COLUMN: n == 0,
        }
        for n in range(5_001)
    ]
    simplified = thin_tracks(
        pa.Table.from_pylist(track), angle=0.1 / 6371, gap_ms=600_000
    )
    retained_indices = [ts // 1000 for ts in simplified["ts"].to_pylist()]
    assert len(retained_indices) <= 1.5 * 501
    assert all(
        find_max_interpolation_error(track[a : b + 1])[0] <= 0.1
        for a, b in pairwise(retained_indices)
    )
