"""Collapse unambiguous GPS fixes into runs, so that map matching searches only ambiguous ones."""

import numpy as np
import pyarrow as pa

from haulwatch.kernels.slices import SLICE_START_COLUMN

# Columns copied from the first and last fix of each run.
ENDPOINT_COLUMNS = ("ts", "lat", "lon", "point_no", "km")


def fold_into_runs(candidates: pa.Table, gap_ms: int) -> pa.Table:
    """Collapse one row per fix and nearby road segment into one row per run and candidate road.

    A run is a sequence of consecutive fixes in a trip that all have the same single candidate road,
    or none. A fix with several candidate roads forms its own run. ``run_seq`` is the ``log_seq`` of
    the run's first fix.
    """
    slice_ids = candidates[SLICE_START_COLUMN].to_numpy().cumsum()
    fix_ids = _change_mask(candidates["log_seq"].to_numpy()).cumsum()
    road = (
        candidates["road"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    sort_order = np.lexsort(
        (candidates["point_no"], candidates["offset_km"], road, fix_ids)
    )
    nearest = sort_order[
        _change_mask(fix_ids[sort_order]) | _change_mask(road[sort_order])
    ]

    is_fix_start = _change_mask(fix_ids[nearest])
    is_ambiguous = ~(is_fix_start & np.roll(is_fix_start, -1))
    is_after_gap = np.diff(candidates["ts"].to_numpy()[nearest], prepend=0) > gap_ms
    is_boundary = (
        _change_mask(slice_ids[nearest]) | _change_mask(road[nearest]) | is_after_gap
    )
    starts = np.flatnonzero(is_boundary | is_ambiguous | np.roll(is_ambiguous, 1))
    sizes = np.diff(starts, append=len(nearest))

    first = candidates.take(nearest[starts])
    last = candidates.take(nearest[starts + sizes - 1])
    return pa.table(
        {
            "vehicle_id": first["vehicle_id"],
            "run_seq": first["log_seq"],
            "fixes": sizes,
            "road": first["road"],
            "offset_km": first["offset_km"],
            **{f"start_{name}": first[name] for name in ENDPOINT_COLUMNS},
            **{f"end_{name}": last[name] for name in ENDPOINT_COLUMNS},
        }
    )


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    return np.append(True, values[1:] != values[:-1])
