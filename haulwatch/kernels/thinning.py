"""Top-down track simplification by time-synchronised distance (Meratnia and de By, 2004)."""

import numpy as np
import pyarrow as pa

from haulwatch.kernels.slices import SLICE_START_COLUMN
from haulwatch.kernels.sphere import unit_vectors

# Quantize errors to this angle (about 1 mm) so that floating-point noise does not affect ranking.
ERROR_STEP = 1.6e-10


def thin_tracks(fixes: pa.Table, angle: float, gap_ms: int) -> pa.Table:
    """Keep trip endpoints, then the maximum-error fix of each span whose error exceeds ``angle``.

    Ties are broken by proximity to the span's midpoint, then by row order. All spans of all trips
    in the table are refined together, one level per pass.
    """
    ts, lat, lon = (fixes[name].to_numpy() for name in ("ts", "lat", "lon"))
    points = unit_vectors(lat, lon)
    is_trip_start = fixes[SLICE_START_COLUMN].to_numpy() | (
        np.diff(ts, prepend=ts[0]) > gap_ms
    )
    keep_mask = is_trip_start | np.roll(is_trip_start, -1)
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        kept_idx = np.flatnonzero(keep_mask)
        insert_pos = kept_idx.searchsorted(pending)
        left, right = kept_idx[insert_pos - 1], kept_idx[insert_pos]
        fraction = (ts[pending] - ts[left]) / np.maximum(ts[right] - ts[left], 1)
        expected = unit_vectors(
            *(x[left] + fraction * (x[right] - x[left]) for x in (lat, lon))
        )
        error = 2 * np.arcsin(
            np.minimum(1, np.linalg.norm(points[pending] - expected, axis=1) / 2)
        )

        _, starts, span_ids = np.unique(left, return_index=True, return_inverse=True)
        exceeds_tolerance = np.maximum.reduceat(error, starts)[span_ids] > angle
        quantized_error = np.floor(error / ERROR_STEP)
        is_max_error = (
            quantized_error == np.maximum.reduceat(quantized_error, starts)[span_ids]
        )
        midpoint_offset = np.where(
            is_max_error, np.abs(2 * pending - left - right + 0.5), np.inf
        )
        is_split_point = (
            midpoint_offset == np.minimum.reduceat(midpoint_offset, starts)[span_ids]
        )
        keep_mask[pending[exceeds_tolerance & is_split_point]] = True
        pending = pending[exceeds_tolerance & ~keep_mask[pending]]
    return fixes.filter(keep_mask).drop_columns(SLICE_START_COLUMN)
