"""Check the Jaccard similarity join against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from haulwatch.llm import set_join
from haulwatch.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from haulwatch.llm.set_join import choose_prefix_boundary, cluster_similar_sets
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_colliding_columns,
    connected_component_ids,
    make_random_words,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts, collect_sorted_tuples

SET_SCHEMA = "id bigint, elements array<bigint>"
JACCARD_THRESHOLD = Fraction(4, 5)


def expected_components(sets, threshold):
    pairs = combinations([set_id for set_id in sets if sets[set_id]], 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return connected_component_ids(
        sets,
        [pair for pair, similarity in similarities.items() if similarity >= threshold],
    )


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_near_duplicate_sets(rng, originals, vocabulary):
    """Generate near-duplicates of varying similarity by applying small edits to earlier members."""
    members = list(originals)
    for _ in range(10 * len(originals)):
        variant = list(rng.choice(members))
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(variant))
            variant[index : index + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        members.append(variant)
    return rng.sample(members, len(members))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "threshold, boundary",
    [
        (JACCARD_THRESHOLD, 0),
        (JACCARD_THRESHOLD, 4),
        (JACCARD_THRESHOLD, 99),
        (Fraction(1, 2), 5),
        (Fraction(1), 2),
    ],
)
def test_clusters_match_brute_force_for_any_prefix_boundary(spark, threshold, boundary):
    rng = random.Random(boundary)
    originals = [rng.sample(range(300), size) for size in range(1, 31)]
    sets = dict(
        enumerate(map(set, make_near_duplicate_sets(rng, originals, range(900))))
    )
    sets_df = create_dataframe(
        spark,
        SET_SCHEMA,
        ((set_id, list(elements)) for set_id, elements in sets.items()),
    )
    actual = dict(
        collect_sorted_tuples(cluster_similar_sets(sets_df, threshold, boundary))
    )
    assert {
        set_id: actual.get(set_id, set_id) for set_id in sets
    } == expected_components(sets, threshold)


def test_prefix_boundary_splits_light_and_heavy_sets_by_scan_cost(spark):
    lengths_and_scans = [
        (2, 1),
        (4, 5_000),
        (4, 9_000),
        (9, 1_000),
        (40, 30_000),
        (5000, 10**12),
    ]
    rows = [(list(range(length)), scanned) for length, scanned in lengths_and_scans]
    assert (
        choose_prefix_boundary(
            create_dataframe(spark, "prefix array<int>, scanned bigint", rows)
        )
        == 4
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_set(spark, monkeypatch):
    rng = random.Random(2)
    sets = [[*rng.sample(range(60), 58), 1000 + set_id] for set_id in range(1500)]
    pair_counts = []
    original_verify = set_join._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(set_join, "_verify", verify_spy)
    actual = collect_sorted_tuples(
        cluster_similar_sets(
            create_dataframe(spark, SET_SCHEMA, enumerate(sets)), JACCARD_THRESHOLD
        )
    )
    assert actual == [(set_id, 0) for set_id in range(1500)]
    assert sum(pair_counts) < 10 * len(sets)


@pytest.mark.side_by_side
@pytest.mark.parametrize("similarity, width", [("0.8", 5), ("0.5", 2)])
def test_document_clusters_match_brute_force(spark, similarity, width):
    rng = random.Random(width)
    vocabulary = make_random_words(rng, 200)
    originals = [
        rng.choices(vocabulary, k=length)
        for length in (*range(1, 12), *range(20, 200, 10))
    ]
    texts = [
        " ".join(words)
        for words in make_near_duplicate_sets(rng, originals, vocabulary)
    ]
    long_text = " ".join(rng.choices(vocabulary, k=100_000))
    texts += [
        None,
        "",
        " \n",
        "",
        "One\ttwo",
        "one  TWO ",
        "É a",
        "é a",
        "one\u00a0two",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "x " * 50,
        "x " * 7,
        long_text,
        f"{long_text} more",
    ]
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    component_ids = expected_components(sets, Fraction(similarity))
    result_df = cluster_by_jaccard(
        create_dataframe(spark, TEXT_SCHEMA, enumerate(texts)), float(similarity), width
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    ]


TEXT = " ".join(f"word{i}" for i in range(40))
EDGE_CASE_ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "y"),
    (2, f"{TEXT} end"),
    (None, "x"),
    (3, None),
    (4, None),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_ROWS, [(1, TEXT), (3, None), (4, None)]), ([], [])],
    ids=["odd", "none"],
)
def test_keeps_one_row_per_cluster(spark, rows, kept):
    documents = with_colliding_columns(
        create_dataframe(spark, TEXT_SCHEMA, rows), "component_id", "set", "turn"
    )
    actual = collect_dicts(drop_near_duplicates(documents).sort("doc_id"))
    assert [(row["doc_id"], row["text"]) for row in actual] == kept
    assert preserves_colliding_columns(actual)
