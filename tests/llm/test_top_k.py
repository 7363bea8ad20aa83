"""Check MaxScore top-k retrieval against brute-force scoring of every pair."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm.kernels.max_score import ShardIndex, QueryTerm
from haulwatch.llm.top_k import quantise, top_k
from tests.llm.support import with_colliding_columns
from tests.support.tables import create_dataframe, collect_sorted_tuples

SCHEMA = "vec_id bigint, vector map<int, bigint>"
SPARSE_VECTORS = st.dictionaries(st.integers(0, 11), st.integers(-4, 9), max_size=12)


def best(query, vectors, k, excluded_id):
    scores = {
        vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for vec_id, vector in vectors.items()
        if vec_id != excluded_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def make_shard(vectors):
    list_type = pa.list_(pa.int64())
    terms = pa.array([list(vector) for vector in vectors.values()], list_type)
    weights = pa.array(
        [list(vector.values()) for vector in vectors.values()], list_type
    )
    return ShardIndex(
        pa.table({"vec_id": list(vectors), "terms": terms, "weights": weights})
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), SPARSE_VECTORS, min_size=1),
    SPARSE_VECTORS,
    st.integers(1, 3),
)
def test_shard_search_matches_brute_force_with_ties_zeros_and_negative_weights(
    vectors, query, k
):
    assert list(zip(*make_shard(vectors).search(query, k, 0))) == best(
        query, vectors, k, 0
    )


def test_non_essential_terms_are_probed_for_few_rows_and_never_traversed(monkeypatch):
    rng = random.Random(1)
    vectors = {
        vec_id: {term: rng.randint(1, 3) for term in range(1, 4)}
        for vec_id in range(2000)
    }
    for vec_id in range(0, 2000, 100):
        vectors[vec_id][0] = 50 + vec_id // 100
    traversals, probe_sizes = [], []
    traverse = QueryTerm.traverse
    probe = QueryTerm.probe
    monkeypatch.setattr(
        QueryTerm, "traverse", lambda *args: traversals.append(traverse(*args))
    )
    monkeypatch.setattr(
        QueryTerm,
        "probe",
        lambda *args: probe(*args) or probe_sizes.append(len(args[1])),
    )
    query = dict.fromkeys(range(4), 1)
    assert list(zip(*make_shard(vectors).search(query, 5, None))) == best(
        query, vectors, 5, None
    )
    assert len(traversals) == 1 and max(probe_sizes) <= 20


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "terms, skip_own", [(16, True), (200, False)], ids=["dense", "sparse"]
)
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, terms, skip_own):
    rng = random.Random(terms)
    random_vectors = [
        {term: rng.randint(-9, 9) for term in rng.sample(range(terms), 16)}
        for _ in range(600)
    ]
    vectors = {
        vec_id: random_vectors[vec_id if vec_id % 3 else 0] for vec_id in range(600)
    }
    vectors_df = create_dataframe(spark, SCHEMA, vectors.items())
    result_df = top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, skip_own, 1500, 300
    )
    assert collect_sorted_tuples(result_df) == [
        (query_id, rank, *hit)
        for query_id in range(0, 600, 10)
        for rank, hit in enumerate(
            best(vectors[query_id], vectors, 5, query_id if skip_own else None), 1
        )
    ]


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [1e30, 0.0]),
        (None, [1.0, 1.0]),
        *(
            (4, invalid_vector)
            for invalid_vector in (None, [None, 1.0], [float("nan")], [float("-inf")])
        ),
    ]
    vectors_df = create_dataframe(spark, "vec_id bigint, embedding array<float>", rows)
    vectors_df = with_colliding_columns(
        vectors_df.withColumn("vector", quantise("embedding")), "terms", "shard"
    )
    assert collect_sorted_tuples(
        top_k(vectors_df.where("vec_id IN (0, 4)"), vectors_df, 5)
    ) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
    ]
    empty_df = create_dataframe(spark, SCHEMA, [])
    assert (
        top_k(vectors_df, empty_df, 5).union(top_k(empty_df, vectors_df, 5)).isEmpty()
    )
