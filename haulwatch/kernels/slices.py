"""Rebatch a task's sorted Arrow data so that no slice of a series is split across kernel calls."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_START_COLUMN = "_opens_slice"
# Slices grow with the data, so cap the input of kernels whose result is unaffected by splitting.
MAX_ROWS_IN_MEMORY = 500_000


def slice_bounds(table: pa.Table) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` row offsets of each slice in a table of complete slices."""
    starts = np.flatnonzero(table[SLICE_START_COLUMN].to_numpy()).tolist()
    return list(pairwise([*starts, table.num_rows]))


def apply_to_whole_slices(
    work: Callable[[pa.Table], pa.Table], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to about one batch at a time, buffering the trailing slice until complete."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(
            batch[SLICE_START_COLUMN].to_numpy(zero_copy_only=False)
        )
        if len(starts):
            complete_slices = pa.Table.from_batches(
                [*buffer, batch.slice(0, starts[-1])]
            )
            buffer = [batch.slice(starts[-1])]
            if complete_slices.num_rows:
                yield from work(complete_slices).to_batches()
        elif batch.num_rows:
            buffer.append(batch)
    if buffer:
        yield from work(pa.Table.from_batches(buffer)).to_batches()
