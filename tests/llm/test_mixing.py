"""Tests for weighted source mixing and the underlying prefix sums."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from haulwatch.llm.mixing import mix_sources, plan_mix
from haulwatch.llm.prefix_sums import PrefixSums
from haulwatch.llm.reports import source_mix
from haulwatch.session import fork_session
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_colliding_columns,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts, collect_sorted_tuples

SCHEMA = f"{TEXT_SCHEMA}, source string"


def expected_targets(sizes, weights):
    capped_targets = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped_targets
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_matches_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(sizes, dict(zip(sources, cycle((5, 2, 1)))))
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row["size"] for row in source_rows
        )


def make_skewed_corpus():
    rng = random.Random(1)
    sources = (
        ["hot"] * 1500 + ["Z", "a", "é", "\uffff", "😀", None] * 100 + ["A", "b"] * 3
    )
    return [
        (doc_id, "w\t" * int(rng.paretovariate(1.2) * 5), source)
        for doc_id, source in enumerate(sources)
    ]


def test_prefix_sums_are_exact_and_partitions_are_balanced_under_skew(spark):
    options = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    columns = {
        "group": F.greatest(F.col("id") % 10 - 6, F.lit(0)),
        "position": F.col("id") * F.col("id"),
        "tie": F.lit(0),
        "amount": F.col("id") % 7,
    }
    df = fork_session(spark, options).range(8000).withColumns(columns)
    actual = collect_dicts(
        PrefixSums.of(df).add_to(df).withColumn("task", F.spark_partition_id())
    )
    for group in range(4):
        group_rows = sorted(
            (row for row in actual if row["group"] == group), key=lambda row: row["id"]
        )
        assert [row["rows_before"] for row in group_rows] == list(
            range(len(group_rows))
        )
        expected_sums = accumulate(
            (row["amount"] for row in group_rows[:-1]), initial=0
        )
        assert [row["amount_before"] for row in group_rows] == list(expected_sums)
    assert max(Counter(row["task"] for row in actual).values()) < 2 * len(actual) / 8


def test_each_source_is_within_one_document_of_target(as_if_large):
    assert_matches_targets(
        collect_dicts(
            plan_mix(
                create_dataframe(as_if_large, SCHEMA, make_skewed_corpus()), (5, 2, 1)
            )
        )
    )


def test_mix_matches_plan_and_depends_on_seed_not_input_order(spark):
    documents = create_dataframe(spark, SCHEMA, make_skewed_corpus())
    weights = {"hot": 3, None: 1, "absent": 9}
    planned_copies = collect_sorted_tuples(
        plan_mix(documents, weights, 0.5).where("copies > 0"), "doc_id", "copies"
    )
    same_seed_rows, other_seed_rows = (
        collect_dicts(mix_sources(documents.repartition(5), weights, 0.5, seed=seed))
        for seed in (0, 1)
    )
    assert Counter(row["doc_id"] for row in same_seed_rows) == dict(planned_copies)
    assert Counter(row["doc_id"] for row in other_seed_rows) != dict(planned_copies)
    assert {row["source"] for row in same_seed_rows} == {"hot", None}


def test_plan_includes_all_edge_case_rows(spark):
    rows = [(1, "a b", "x")] * 3 + [(None, "c", None), (2, None, "y"), (3, " \n", "y")]
    rows.append((4, "long\u00a0word " * 300_000, "z"))
    documents = with_colliding_columns(
        create_dataframe(spark, SCHEMA, rows), "size", "copies", "tie"
    )
    planned_rows = collect_dicts(plan_mix(documents, (5, 2, 1)))
    assert sorted(row["size"] for row in planned_rows) == [0, 0, 1, 2, 2, 2, 300_000]
    assert preserves_colliding_columns(planned_rows)
    assert_matches_targets(planned_rows)
    assert mix_sources(create_dataframe(spark, SCHEMA, []), (5, 2, 1)).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(create_dataframe(spark, SCHEMA, []), {"a": -1})


def test_sample_mix_matches_targets(spark, sample_dir):
    documents = {
        row["doc_id"]: row for row in read_sample_table(sample_dir, "documents")
    }
    rows = [
        row | documents.pop(row["doc_id"])
        for row in collect_dicts(source_mix(spark, sample_dir))
    ]
    assert not documents
    assert all(row["size"] == len(row["text"].encode().split()) for row in rows)
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_matches_targets(rows)
