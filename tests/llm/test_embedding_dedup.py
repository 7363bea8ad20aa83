"""Check embedding deduplication with spherical-cap filters against an all-pairs comparison."""

import numpy as np
import pytest

from haulwatch.llm.embedding_dedup import cluster_by_cosine
from haulwatch.llm.kernels.caps import RELATIVE_CAP_HEIGHT, ProductCode, l2_normalise
from haulwatch.llm.reports import embedding_duplicates
from tests.llm.support import (
    connected_component_ids,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    component_ids = connected_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, adjacency[row].sum(), component_ids[row], component_ids[row] == row)
        for row in range(len(vectors))
    ]


def test_list_decoding_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    code = ProductCode(rng.normal(size=(3, 12, 7)) / 6, height=0.45)
    first, second, third = code.books
    directions = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    vectors = l2_normalise(rng.normal(size=(300, 12)))
    dot_products = vectors @ directions.reshape(12, -1)
    cap_heights = np.minimum(
        code.height, RELATIVE_CAP_HEIGHT * dot_products.max(axis=1, keepdims=True)
    )
    assert np.array_equal(code.decode(vectors), np.nonzero(dot_products >= cap_heights))


@pytest.mark.parametrize(
    "dimensions, filters", [(3, 512), (64, 3_000), (64, 10**7), (256, 10**5)]
)
def test_recall_at_threshold_holds_across_code_sizes(dimensions, filters):
    rng = np.random.default_rng(2)
    code = ProductCode.design(dimensions, filters, 0.9, 0.98, seed=0)
    base_vectors = l2_normalise(rng.exponential(size=(500, dimensions)) - 0.8)
    filter_hits = [
        set(zip(*code.decode(vectors)))
        for vectors in (base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9))
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 0.95 * len(
        base_vectors
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.normal(size=(1000, 64)))
    neighbours = [
        make_vectors_at_cosine(rng, base_vectors[:500], 0.900001),
        make_vectors_at_cosine(rng, base_vectors[500:], 0.899999),
    ]
    vectors = np.concatenate([base_vectors, *neighbours])
    actual = collect_sorted_tuples(
        cluster_by_cosine(create_dataframe(spark, SCHEMA, enumerate(vectors.tolist())))
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.95 * expected_degrees.sum() > 0


def test_dense_clusters_duplicates_and_chains_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(4)
    centres = l2_normalise(rng.normal(size=(100, 32)))
    tight_cluster = make_vectors_at_cosine(
        rng, np.repeat(centres[:1], 150, axis=0), 0.998
    )
    loose_cluster = make_vectors_at_cosine(
        rng, np.repeat(centres[1:2], 60, axis=0), 0.985
    )
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.concatenate(
            [centres, tight_cluster, tight_cluster[[0] * 90], loose_cluster, 7 * chain]
        )
    )
    result_df = cluster_by_cosine(
        create_dataframe(spark, SCHEMA, enumerate(vectors.tolist())), tile_rows=40
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (10, [1.0]),
        (10, [1.0]),
        (11, [1e200, 1e199]),
        (12, [1e-200, 0.0]),
        (None, [1.0]),
    ]
    embeddings = with_colliding_columns(
        create_dataframe(spark, SCHEMA, [*enumerate(invalid_vectors), *rows]),
        "vector",
        "kept",
    )
    assert collect_sorted_tuples(cluster_by_cosine(embeddings)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 2, 10, vec_id == 10) for vec_id in (10, 11, 12)),
    ]
    assert cluster_by_cosine(create_dataframe(spark, SCHEMA, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert collect_sorted_tuples(embedding_duplicates(spark, sample_dir)) == expected
