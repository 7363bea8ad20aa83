"""Stay point detection. A stay is a run of GPS fixes close to its first fix, the anchor."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulwatch.kernels.slices import slice_bounds
from haulwatch.kernels.sphere import chord_length, unit_vectors

FIX_COLUMNS = ("vehicle_id", "log_seq", "ts", "lat", "lon")
STAY_FIELDS = {
    "anchor_seq": pa.int64(),
    "start_ts": pa.int64(),
    "lat": pa.float64(),
    "lon": pa.float64(),
    "end_ts": pa.int64(),
}
ENTRY_STATE_FIELDS = {
    "ts": pa.int64(),
    "lat": pa.float64(),
    "lon": pa.float64(),
    "last": pa.struct(STAY_FIELDS),
}
SEGMENT_SCHEMA = pa.schema(
    {
        "vehicle_id": pa.int64(),
        "slice_ts": pa.int64(),
        "slice_seq": pa.int64(),
        "closes_slice": pa.bool_(),
        "fixes": pa.int64(),
        **STAY_FIELDS,
        "ways_in": pa.list_(pa.struct(ENTRY_STATE_FIELDS)),
    }
)
INITIAL_SCAN_ROWS = 64
MAX_DISTANCES_PER_BATCH = 2**18


class StayRule(NamedTuple):
    """Stay detection thresholds.

    A stay ends when a fix is more than ``angle`` from the anchor or follows a gap longer than
    ``gap_ms``. It qualifies only if it lasts at least ``min_ms``.
    """

    angle: float
    gap_ms: int
    min_ms: int


class Stay(NamedTuple):
    """A possibly incomplete stay: its anchor and the timestamp of its latest fix."""

    anchor_seq: int
    start_ts: int
    lat: float
    lon: float
    end_ts: int


class Track:
    """Consecutive GPS fixes of one vehicle."""

    def __init__(self, ts: Sequence, lat: Sequence, lon: Sequence, rule: StayRule):
        self._ts = np.asarray(ts)
        self._places = unit_vectors(lat, lon)
        self._rule = rule
        self._after_gaps = np.append(
            np.flatnonzero(np.diff(ts) > rule.gap_ms) + 1, len(ts)
        )
        step_distances = np.linalg.norm(np.diff(self._places, axis=0), axis=1)
        can_start_stay = (step_distances <= chord_length(rule.angle)) | (
            rule.min_ms <= 0
        )
        self._lingering = np.append(np.flatnonzero(can_start_stay), len(ts) - 1)

    def first_anchor(self, prev_stay: Stay | None) -> int:
        """Return the index of the first row that does not extend the preceding open stay."""
        if prev_stay is None or self._ts[0] - prev_stay.end_ts > self._rule.gap_ms:
            return 0
        return self._leave(
            unit_vectors([prev_stay.lat], [prev_stay.lon]), np.array([0])
        )[0]

    def stays_from(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and end indices of the next stay at or after each anchor.

        If ``min_ms`` is positive, single-fix stays before the last row are skipped.
        """
        anchors = self._lingering[self._lingering.searchsorted(anchors)]
        return anchors, self._leave(self._places[anchors], anchors + 1)

    def last_anchors(self, max_candidates: int) -> np.ndarray:
        """Return the final anchor for each candidate first anchor; empty if there are too many."""
        cutoff = self._leave(self._places[:1], np.array([0]), radii=2.001)[0]
        anchors = np.arange(
            cutoff + 1 if cutoff < min(max_candidates, len(self._ts)) else 0
        )
        active = np.arange(len(anchors))
        while len(active):
            starts, ends = self.stays_from(anchors[active])
            anchors[active] = np.where(ends < len(self._ts), ends, starts)
            active = active[ends < len(self._ts)]
        return anchors

    def _leave(
        self, centres: np.ndarray, starts: np.ndarray, radii: float = 1
    ) -> np.ndarray:
        """Scan from each start for the first row outside its centre's radius or after a time gap.

        ``radii`` is a multiplier on the stay radius.
        """
        limits = self._after_gaps[self._after_gaps.searchsorted(starts)]
        ends = starts.copy()
        pending = np.arange(len(starts))
        width = INITIAL_SCAN_ROWS
        while len(pending):
            row_idx = ends[pending, None] + np.arange(width)
            offsets = (
                self._places.take(row_idx, axis=0, mode="clip") - centres[pending, None]
            )
            is_outside = np.linalg.norm(offsets, axis=2) > radii * chord_length(
                self._rule.angle
            )
            is_outside |= row_idx >= limits[pending, None]
            found = is_outside.any(axis=1)
            ends[pending] += np.where(found, is_outside.argmax(axis=1), width)
            width = min(
                2 * width, INITIAL_SCAN_ROWS + MAX_DISTANCES_PER_BATCH // len(pending)
            )
            pending = pending[~found]
        return ends


def stay_pieces(
    fixes: pa.Table, rule: StayRule, incoming: Mapping[int, Stay], most_ways: int
) -> pa.Table:
    """Return per-slice segments of stays that last ``min_ms`` or may continue in the next slice.

    A slice is keyed by the ``log_seq`` of its first fix. ``incoming`` maps that key to the stay
    open at the start of the slice. A slice's final segment also lists its entry states in
    ``ways_in``, if there are at most ``most_ways``: each candidate first anchor, paired with the
    resulting ``last`` stay.
    """
    columns, rows = [fixes[name].to_numpy() for name in FIX_COLUMNS], []
    for start, end in slice_bounds(fixes):
        rows += _pieces(
            [column[start:end] for column in columns], rule, incoming, most_ways
        )
    return pa.Table.from_pylist(
        [dict(zip(SEGMENT_SCHEMA.names, row)) for row in rows], SEGMENT_SCHEMA
    )


def _pieces(
    columns: list[np.ndarray],
    rule: StayRule,
    incoming: Mapping[int, Stay],
    most_ways: int,
) -> Iterator[tuple]:
    vehicle_ids, seq, ts, lat, lon = columns
    track = Track(ts, lat, lon, rule)
    prev_stay = incoming.get(seq[0])

    def make_stay(anchor: int, end: int) -> Stay:
        return Stay(seq[anchor], ts[anchor], lat[anchor], lon[anchor], ts[end - 1])

    end = track.first_anchor(prev_stay)
    segments = [(end, prev_stay._replace(end_ts=ts[end - 1]))] if end else []
    while end < len(ts):
        (anchor,), (end,) = track.stays_from(np.array([end]))
        segments.append((end - anchor, make_stay(anchor, end)))
    for size, closed_stay in segments[:-1]:
        if closed_stay.end_ts - closed_stay.start_ts >= rule.min_ms:
            yield vehicle_ids[0], ts[0], seq[0], False, size, *closed_stay, []
    last_stays = (
        make_stay(anchor, end)
        for anchor in (track.last_anchors(most_ways) if most_ways else ())
    )
    size, open_stay = segments[-1]
    yield vehicle_ids[0], ts[0], seq[0], True, size, *open_stay, list(
        zip(ts, lat, lon, last_stays)
    )
