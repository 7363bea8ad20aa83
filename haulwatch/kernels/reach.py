"""Shortest-path distances for graphs small enough to fit in each task's memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

UNREACHED = np.iinfo(np.int64).max
# Sources are searched in chunks sized to keep every per-iteration array below this length.
MAX_CELLS_PER_BATCH = 2_000_000


class OwnerIndex:
    """CSR-style index from integer keys to their positions in a key column."""

    def __init__(self, keys: np.ndarray, count: int):
        self.order = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=count)
        self._ends = np.cumsum(self._sizes)

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's row count and the rows' positions in a column sorted by ``order``."""
        sizes = self._sizes[keys]
        offsets = self._ends[keys] - np.cumsum(sizes)
        return sizes, np.repeat(offsets, sizes) + np.arange(sizes.sum())


class MultiSourceBellmanFord:
    """Multi-source Bellman-Ford that expands only the nodes whose distance just decreased.

    Args:
        edges: Directed edges (``node``, ``neighbour``, ``length``), present in both directions.
        members: Group membership (``node``, ``group``).
        limit: Maximum search distance.
    """

    def __init__(self, edges: pa.Table, members: pa.Table, limit: int):
        src_nodes = edges["node"].to_numpy()
        member_nodes = members["node"].to_numpy()
        self._nodes = np.union1d(src_nodes, member_nodes)
        self._steps = OwnerIndex(self._nodes.searchsorted(src_nodes), len(self._nodes))
        self._neighbour = self._nodes.searchsorted(edges["neighbour"].to_numpy())[
            self._steps.order
        ]
        self._length = edges["length"].to_numpy()[self._steps.order]
        self._members = OwnerIndex(
            self._nodes.searchsorted(member_nodes), len(self._nodes)
        )
        groups = members["group"].to_numpy()[self._members.order]
        self._groups, self._group = np.unique(groups, return_inverse=True)
        self._limit = limit

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``distance`` from each ``source`` to every ``group`` within the limit."""
        chunk_size = max(
            1, MAX_CELLS_PER_BATCH // (len(self._length) + len(self._group) + 1)
        )
        node_dist = np.full(chunk_size * len(self._nodes), UNREACHED)
        group_dist = np.full(chunk_size * len(self._groups), UNREACHED)
        for batch in batches:
            sources = np.intersect1d(batch["source"].to_numpy(), self._nodes)
            for start in range(0, len(sources), chunk_size):
                chunk = sources[start : start + chunk_size]
                visited = self._search(self._nodes.searchsorted(chunk), node_dist)
                source_idx, node_idx = np.divmod(visited, len(self._nodes))
                sizes, member_idx = self._members.of(node_idx)
                cells = (
                    np.repeat(source_idx * len(self._groups), sizes)
                    + self._group[member_idx]
                )
                updated = _relax_cells(
                    group_dist, cells, np.repeat(node_dist[visited], sizes)
                )
                source_idx, group_idx = np.divmod(updated, len(self._groups))
                columns = [
                    chunk[source_idx],
                    self._groups[group_idx],
                    group_dist[updated],
                ]
                yield pa.record_batch(columns, names=["source", "group", "distance"])
                # Reset only the visited cells, so a short search stays cheap in a large graph.
                node_dist[visited] = group_dist[updated] = UNREACHED

    def _search(self, sources: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Fill ``distances``, a flattened source-by-node matrix, and return the visited cells."""
        frontier = np.arange(len(sources)) * len(self._nodes) + sources
        distances[frontier] = 0
        visited = [frontier]
        while len(frontier):
            node_idx = frontier % len(self._nodes)
            degrees, edge_idx = self._steps.of(node_idx)
            candidates = (
                np.repeat(distances[frontier], degrees) + self._length[edge_idx]
            )
            in_range = candidates <= self._limit
            cells = (
                np.repeat(frontier - node_idx, degrees) + self._neighbour[edge_idx]
            )[in_range]
            visited.append(_deduplicate_sorted(cells[distances[cells] == UNREACHED]))
            frontier = _relax_cells(distances, cells, candidates[in_range])
        return np.concatenate(visited)


def _relax_cells(
    distances: np.ndarray, cells: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Apply each cell's minimum candidate distance if it is lower, and return the updated cells."""
    is_shorter = candidates < distances[cells]
    np.minimum.at(distances, cells[is_shorter], candidates[is_shorter])
    return _deduplicate_sorted(cells[is_shorter])


def _deduplicate_sorted(cells: np.ndarray) -> np.ndarray:
    cells = np.sort(cells)
    return cells[np.diff(cells, prepend=-1) > 0]
