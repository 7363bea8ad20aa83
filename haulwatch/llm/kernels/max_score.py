"""Term-at-a-time MaxScore over one shard's inverted index (Turtle and Flood, 1995)."""

from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
BIGINT = np.iinfo(np.int64)
# Seed the threshold from the top few rows under the quarter of terms with the highest upper bounds.
LEADING_SHARE = 0.25
SEEDS_PER_RESULT = 4


class Postings(NamedTuple):
    """The rows that contain a term, with their weights. ``rows`` is None if all rows contain it."""

    rows: np.ndarray | None
    weights: np.ndarray
    least: int
    most: int


class QueryTerm(NamedTuple):
    """A term's query weight and its postings."""

    factor: int
    postings: Postings

    def bound(self) -> int:
        """Return an upper bound on the term's score contribution. Rows without the term get 0."""
        return max(
            0, self.factor * self.postings.least, self.factor * self.postings.most
        )

    def traverse(self, scores: np.ndarray) -> None:
        """Add the term's contribution to the score of every row that contains it."""
        rows = slice(None) if self.postings.rows is None else self.postings.rows
        scores[rows] += self.factor * self.postings.weights.astype(
            scores.dtype, copy=False
        )

    def probe(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Add the term's contribution to the scores of the given rows only."""
        term_rows, weights = self.postings[:2]
        if term_rows is None:
            weights = weights[rows]
        else:
            positions = np.minimum(term_rows.searchsorted(rows), len(term_rows) - 1)
            weights = weights[positions] * (term_rows[positions] == rows)
        scores += self.factor * weights.astype(scores.dtype, copy=False)


class ShardIndex:
    """An inverted index over rows of ``vec_id``, ``terms`` and ``weights``."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id").combine_chunks()
        self.ids = vectors["vec_id"].to_numpy()
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(vectors["terms"]).to_numpy()[term_order]
        weights = pc.list_flatten(vectors["weights"]).to_numpy()[term_order]
        term_ids, starts = np.unique(terms[term_order], return_index=True)
        self._index = {}
        for term_id, (start, end) in zip(
            term_ids.tolist(), pairwise([*starts, len(terms)])
        ):
            term_weights = weights[start:end]
            term_rows = rows[start:end]
            sparse_rows = term_rows if len(term_rows) < len(self.ids) else None
            self._index[term_id] = Postings(
                sparse_rows,
                term_weights,
                int(term_weights.min()),
                int(term_weights.max()),
            )

    def search(
        self, query: dict[int, int], k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` rows, omitting ``exclude_id``."""
        terms = [
            QueryTerm(query[term_id], self._index[term_id])
            for term_id in query
            if term_id in self._index
        ]
        terms.sort(key=QueryTerm.bound, reverse=True)
        # Suffix sums of the upper bounds: the most that the remaining terms can add to any score.
        remaining_bounds = list(
            accumulate(map(QueryTerm.bound, reversed(terms)), initial=0)
        )[::-1]
        max_abs_score = sum(
            abs(weight) * max(-postings.least, postings.most)
            for weight, postings in terms
        )
        scores = np.zeros(
            len(self.ids), np.int64 if max_abs_score < BIGINT.max // 2 else object
        )
        rows = (
            np.arange(len(self.ids))
            if exclude_id is None
            else np.flatnonzero(self.ids != exclude_id)
        )

        num_essential = ceil(len(terms) * LEADING_SHARE)
        for term in terms[:num_essential]:
            term.traverse(scores)
        threshold = -max_abs_score
        if len(rows) > k:
            threshold = _kth_score_lower_bound(
                k, rows, scores[rows], terms[num_essential:]
            )
        # A term is essential while a row with none of the earlier terms could reach the threshold.
        while (
            num_essential < len(terms) and remaining_bounds[num_essential] >= threshold
        ):
            terms[num_essential].traverse(scores)
            num_essential += 1

        scores = scores[rows]
        for term, remaining_bound in zip(
            terms[num_essential:], remaining_bounds[num_essential:]
        ):
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive]
            term.probe(rows, scores)
        candidates = np.flatnonzero(scores >= threshold)
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return self.ids[rows[top_k]], scores[top_k].clip(BIGINT.min, BIGINT.max).astype(
            np.int64
        )


def search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` rows of one shard for each query in one block."""
    if not queries.num_rows or not vectors.num_rows:
        return HITS_SCHEMA.empty_table()
    shard, hits = ShardIndex(vectors), []
    for query in queries.to_pylist():
        query_id = query["vec_id"]
        weights = dict(zip(query["terms"], query["weights"]))
        ids, scores = shard.search(weights, k, query_id if exclude_self else None)
        hits.append(
            pa.record_batch(
                [np.full(len(ids), query_id), ids, scores], schema=HITS_SCHEMA
            )
        )
    return pa.Table.from_batches(hits).combine_chunks()


def _kth_score_lower_bound(
    k: int, rows: np.ndarray, partial_scores: np.ndarray, terms: list[QueryTerm]
) -> int:
    """Return a lower bound on the k-th best score by fully scoring the most promising rows."""
    num_seeds = min(len(rows), SEEDS_PER_RESULT * k)
    seeds = np.argpartition(partial_scores, -num_seeds)[-num_seeds:]
    rows, scores = rows[seeds], partial_scores[seeds]
    for term in terms:
        term.probe(rows, scores)
    return int(np.sort(scores)[-k])
