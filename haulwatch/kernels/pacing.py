"""Throttle rows so that each selected row is at least ``pause`` (the cooldown) after the last.

Both kernels process one batch at a time, regardless of slice length.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from haulwatch.kernels.slices import SLICE_START_COLUMN

NEVER = np.iinfo(np.int64).max


def pick_paced(
    batches: Iterable[pa.RecordBatch], pause: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that remain after throttling.

    In each slice, selection starts at the row where ``enters`` is true, or at the first row if
    ``enters`` is null.
    """
    cooldown_end = NEVER
    for batch in batches:
        times, selected = batch["at"].to_numpy(), []
        is_entry = batch["enters"].fill_null(batch[SLICE_START_COLUMN]).to_numpy(False)
        for is_slice_start, start, end in _iter_slice_segments(batch):
            if is_slice_start:
                cooldown_end = NEVER
            if is_entry[start:end].any():
                start += is_entry[start:end].argmax()
                cooldown_end = times[start]
            while (start := start + times[start:end].searchsorted(cooldown_end)) < end:
                selected.append(start)
                cooldown_end = times[start] + pause
        yield batch.take(np.array(selected, np.int64)).drop_columns(
            ["enters", SLICE_START_COLUMN]
        )


def ways_through(
    batches: Iterable[pa.RecordBatch], pause: int
) -> Iterator[pa.RecordBatch]:
    """Compute a slice's final cooldown end (``free_at``) for each row that could be selected first.

    The candidates are the rows within ``pause`` of the slice start plus the next row, deduplicated
    by timestamp.
    """
    candidates: list[pa.RecordBatch] = []
    cooldown_ends = np.empty(0, np.int64)
    for batch in batches:
        for is_slice_start, start, end in _iter_slice_segments(batch):
            times = batch["at"].to_numpy()[start:end]
            if is_slice_start:
                yield from _append_free_at(candidates, cooldown_ends)
                candidates, cooldown_ends = [], cooldown_ends[:0]
                cutoff_ts = times[0] + pause
                latest_ts = times[0] - 1
            if latest_ts < cutoff_ts:
                prefix = times[: times.searchsorted(cutoff_ts) + 1]
                unique_idx = np.flatnonzero(np.diff(prefix, prepend=latest_ts))
                candidates.append(batch.take(start + unique_idx))
                cooldown_ends = np.append(cooldown_ends, prefix[unique_idx])
                latest_ts = prefix[-1]
            cooldown_ends = _advance(cooldown_ends, times, pause)
    yield from _append_free_at(candidates, cooldown_ends)


def _advance(cooldown_ends: np.ndarray, times: np.ndarray, pause: int) -> np.ndarray:
    """Return each candidate's updated cooldown end after throttling ``times``."""
    next_idx = times.searchsorted(times + pause)
    last = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    first = times.searchsorted(cooldown_ends)
    return np.where(
        first < len(times), times[last.take(first, mode="clip")] + pause, cooldown_ends
    )


def _append_free_at(
    candidates: list[pa.RecordBatch], free_at: np.ndarray
) -> list[pa.RecordBatch]:
    if not candidates:
        return []
    return (
        pa.Table.from_batches(candidates)
        .append_column("free_at", [free_at])
        .to_batches()
    )


def _iter_slice_segments(batch: pa.RecordBatch) -> Iterator[tuple[bool, int, int]]:
    """Split a batch at slice boundaries into ``(is_slice_start, start, end)`` segments."""
    is_slice_start = batch[SLICE_START_COLUMN].to_numpy(False)
    bounds = sorted({0, *np.flatnonzero(is_slice_start).tolist(), batch.num_rows})
    return ((is_slice_start[start], start, end) for start, end in pairwise(bounds))
