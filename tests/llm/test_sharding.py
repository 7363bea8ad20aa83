"""Tests for Hilbert sharding: curve correctness, shard balance and data skipping."""

import random
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulwatch.llm.reports import shard_layout
from haulwatch.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_colliding_columns,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts, collect_sorted_tuples


def assert_shards_in_curve_order(rows):
    """Assert that slots are contiguous and that (shard, slot) order follows the Hilbert curve."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in rows)
    assert [row["slot"] for row in rows] == [
        slot for n in counts.values() for slot in range(n)
    ]
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(rows))


@pytest.mark.side_by_side
@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    cells = list(product(range(2**bits), repeat=dimensions))
    grid = create_dataframe(
        spark, ", ".join(f"{column} int" for column in columns), cells
    )
    curve_points = collect_sorted_tuples(
        grid.select(
            hilbert_index(list(map(F.col, columns)), bits).alias("index"), *columns
        )
    )
    assert [point[0] for point in curve_points] == list(range(len(cells)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1
        for a, b in pairwise(curve_points)
    )


def test_filter_on_either_skewed_column_skips_most_rows(as_if_large, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "", rng.expovariate(1) ** 3, f"site-{rng.randrange(200):03}")
        for doc_id in range(4000)
    ]
    documents = create_dataframe(
        as_if_large, f"{TEXT_SCHEMA}, score double, site string", rows
    )
    write_shards(
        assign_shards(documents, 64, ["score", "site"], "rows"), str(tmp_path / "out")
    )

    written_rows = collect_dicts(as_if_large.read.parquet(str(tmp_path / "out")))
    assert_shards_in_curve_order(written_rows)
    assert set(Counter(row["shard"] for row in written_rows).values()) == {62, 63}
    files = [
        pq.read_table(file).to_pydict() for file in tmp_path.glob("out/*/*.parquet")
    ]
    for column, filter_value in (("score", 0.1), ("site", "site-077")):
        scanned_files = [
            file
            for file in files
            if min(file[column]) <= filter_value <= max(file[column])
        ]
        assert sum(len(file[column]) for file in scanned_files) < len(rows) / 4


def test_hot_key_spans_shards_and_layout_ignores_input_order(spark):
    source = F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string"))
    documents = spark.range(6000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    layout_df, repartitioned_layout_df = (
        assign_shards(df, 7, ["source"], size=F.col("doc_id") % 50 + 1)
        for df in (documents, documents.repartition(5))
    )
    assert collect_sorted_tuples(layout_df) == collect_sorted_tuples(
        repartitioned_layout_df
    )
    assert layout_df.where("source = 'hot'").select("shard").distinct().count() >= 5


def test_assigns_slots_to_all_edge_case_rows(spark):
    schema = f"{TEXT_SCHEMA}, source string, score double, day date"
    rows = [
        (None, None, None, None, None),
        (None, None, None, None, None),
        (1, "", "a", float("nan"), date(2025, 1, 1)),
        (1, "", "a", float("nan"), date(2025, 1, 1)),
        (2, "é" * 1_000_000, "b", float("inf"), date(1900, 1, 1)),
    ]
    documents = with_colliding_columns(
        create_dataframe(spark, schema, rows), "shard", "slot", "start"
    )
    assigned_rows = collect_dicts(
        assign_shards(documents, 40, ["source", "score", "day", F.lit(None)])
    )
    assert len(assigned_rows) == len(rows) and preserves_colliding_columns(
        assigned_rows
    )
    assert_shards_in_curve_order(assigned_rows)
    assert assign_shards(create_dataframe(spark, schema, []), 40, ["source"]).isEmpty()


@pytest.mark.parametrize(
    "shards, dimensions", [(0, ["text"]), (1, []), (1, ["text"] * 7)]
)
def test_rejects_invalid_shard_or_dimension_count(spark, shards, dimensions):
    with pytest.raises(ValueError):
        assign_shards(create_dataframe(spark, TEXT_SCHEMA, []), shards, dimensions)


def test_sample_shards_are_balanced_by_byte_size(spark, sample_dir):
    rows = collect_dicts(shard_layout(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(sample_dir, "documents")
    }
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert actual == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_shards_in_curve_order(rows)
    shard_sizes = defaultdict(int)
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(40))
    mean_shard_size = sum(shard_sizes.values()) / 40
    max_row_size = max(row["size"] for row in rows)
    assert all(
        abs(size - mean_shard_size) <= max_row_size for size in shard_sizes.values()
    )
