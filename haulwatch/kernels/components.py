"""Connected components for graphs small enough to fit in memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` in an edge list (``a``, ``b``) with its component's ``root`` node."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_idx = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    roots = find_component_roots(*np.split(endpoint_idx, 2), len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component. Nodes are indexed from 0."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
