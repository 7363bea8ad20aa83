"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

The space is randomly rotated and split into blocks, each with a small codebook of random
directions. A filter direction takes one codeword from every codebook. A vector's inner product with
it is the sum of the per-block products, so the filters that the vector passes can be enumerated
without scanning the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa

from haulwatch.kernels.components import find_component_roots

LINKS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "links": pa.int64(), "root": pa.int64()}
)
MAX_CODEBOOK_SIZE = 1024
MIN_BLOCK_DIMENSIONS = 16
ROWS_PER_BATCH = 256
TRIAL_PAIRS = 2000
# For a vector far from all filters, the threshold drops to this fraction of its best inner product.
RELATIVE_CAP_HEIGHT = 0.85
HEIGHT_STEP = 0.985


@dataclass(frozen=True)
class ProductCode:
    """Filter directions, and the inner product threshold for a unit vector to pass a filter.

    Attributes:
        books: The codebook of each block, with shape (block, dimension, codeword).
    """

    books: np.ndarray
    height: float

    @classmethod
    def design(
        cls,
        dimensions: int,
        num_filters: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "ProductCode":
        """Sample a code and widen its caps until ``recall`` of the pairs at ``min_cosine`` collide.

        The code is randomly rotated, so trial pairs in random directions represent any other pairs.
        """
        rng = np.random.default_rng(seed)
        num_blocks = max(2, ceil(log(num_filters, MAX_CODEBOOK_SIZE)))
        block_dim = max(MIN_BLOCK_DIMENSIONS, ceil(dimensions / num_blocks))
        rotation = np.linalg.qr(rng.normal(size=(num_blocks * block_dim, dimensions)))[
            0
        ]
        codewords = l2_normalise(
            rng.normal(
                size=(num_blocks, ceil(num_filters ** (1 / num_blocks)), block_dim)
            )
        )
        codebooks = (
            codewords @ rotation.reshape(num_blocks, block_dim, dimensions)
        ).transpose(0, 2, 1) / num_blocks**0.5

        first, orthogonal = l2_normalise(rng.normal(size=(2, TRIAL_PAIRS, dimensions)))
        orthogonal = l2_normalise(
            orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
        )
        second = min_cosine * first + np.sqrt(1 - min_cosine**2) * orthogonal
        code = cls(
            codebooks, float(np.median((first @ codebooks).max(axis=2).sum(axis=0)))
        )
        while code._share_meeting(first, second) < recall:
            code = replace(code, height=code.height * HEIGHT_STEP)
        return code

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) pairs where the row passes the filter, in ascending order."""
        results = [(np.empty(0, np.int64),) * 2]
        for start in range(0, len(unit_vectors), ROWS_PER_BATCH):
            rows, filters = self._decode_few(
                unit_vectors[start : start + ROWS_PER_BATCH]
            )
            results.append((rows + start, filters))
        return tuple(map(np.concatenate, zip(*results)))

    def _decode_few(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode one batch block by block, pruning candidates that cannot reach the threshold."""
        products = unit_vectors @ self.books
        best = products.max(axis=2)
        slack = best.sum(axis=0) - np.minimum(
            self.height, RELATIVE_CAP_HEIGHT * best.sum(axis=0)
        )
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        for losses in best[:, :, None] - products:
            candidates, codewords = np.nonzero(losses[rows] <= slack[:, None])
            rows = rows[candidates]
            filters = filters[candidates] * losses.shape[1] + codewords
            slack = slack[candidates] - losses[rows, codewords]
        return rows, filters

    def _share_meeting(self, first: np.ndarray, second: np.ndarray) -> float:
        num_pairs = len(first)
        keys = [
            filters * num_pairs + rows
            for rows, filters in map(self.decode, (first, second))
        ]
        return (
            len(np.unique(np.intersect1d(*keys, assume_unique=True) % num_pairs))
            / num_pairs
        )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length along the last axis."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def list_filters(code: ProductCode, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the ids of the filters that each vector passes."""
    for vectors in batches:
        rows, filters = code.decode(
            l2_normalise(_to_scaled_matrix(vectors, code.books.shape[1]))
        )
        offsets = rows.searchsorted(np.arange(len(vectors) + 1))
        yield pa.ListArray.from_arrays(offsets.astype(np.int32), filters)


def verify_tile(tile: pa.Table, dimensions: int, min_cosine: float) -> pa.Table:
    """Compare two buckets of one filter's vectors, or one bucket with itself.

    Pairs are aggregated within the task. Each linked vector gets its number of ``links``, weighted
    by each neighbour's ``copies``, and the minimum id connected to it in this tile as ``root``.
    """
    tile = tile.sort_by("vec_id").combine_chunks()
    filter_id, low, high = (tile[name][0].as_py() for name in ("filter", "low", "high"))
    ids, copies, buckets = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "part")
    )
    left = np.flatnonzero(buckets == low)
    right = np.flatnonzero(buckets == high)
    vectors = _to_scaled_matrix(tile["vector"].chunk(0), dimensions)
    norms = np.linalg.norm(vectors, axis=1)
    linked = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if low == high:
        linked = np.triu(linked, 1)
    left_mask = linked.any(axis=1)
    right_mask = linked.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    linked = linked[left_mask][:, right_mask]
    if not len(left):
        return LINKS_SCHEMA.empty_table()

    # A pair can collide in several filters, so count it only in the one with the lowest id.
    linked &= ~_share_earlier_filter(tile["filters"].chunk(0), left, right, filter_id)
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    link_counts = np.bincount(a, copies[b], len(ids)) + np.bincount(
        b, copies[a], len(ids)
    )
    result = pa.table(
        [ids, link_counts.astype(np.int64), ids[find_component_roots(a, b, len(ids))]],
        schema=LINKS_SCHEMA,
    )
    return result.filter(link_counts > 0)


def _share_earlier_filter(
    filters: pa.Array, left: np.ndarray, right: np.ndarray, filter_id: int
) -> np.ndarray:
    """Return whether each (left, right) pair shares a filter with an id below ``filter_id``."""
    sides = [filters.take(rows) for rows in (left, right)]
    shared_ids = np.intersect1d(*(side.flatten() for side in sides))
    shared_ids = shared_ids[shared_ids < filter_id]
    indicators = []
    for side in sides:
        filter_ids, rows = (
            side.flatten().to_numpy(),
            side.value_parent_indices().to_numpy(),
        )
        is_shared = np.isin(filter_ids, shared_ids)
        indicators.append(np.zeros((len(side), len(shared_ids)), np.float32))
        indicators[-1][
            rows[is_shared], shared_ids.searchsorted(filter_ids[is_shared])
        ] = 1
    return indicators[0] @ indicators[1].T > 0


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaled by powers of two so squaring cannot overflow."""
    matrix = np.zeros((len(vectors), dimensions))
    lengths = vectors.value_lengths().to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
