"""Shared test data helpers and brute-force reference implementations."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import Rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "group",
    "position",
    "amount",
    "block",
    "version",
    "evidence",
    "fit",
    "a.b",
)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a sentinel string column for each name in ``COLLIDING_COLUMNS`` and ``extra_columns``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def preserves_colliding_columns(rows: Rows) -> bool:
    """Return whether ``COLLIDING_COLUMNS`` kept the value set by :func:`with_colliding_columns`."""
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def make_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random four-letter pseudowords."""
    return [
        "".join(rng.choices("bdfgklmnprstvz", k=3)) + rng.choice("aeiou")
        for _ in range(count)
    ]


def read_sample_table(sample_dir: str, table_name: str) -> Rows:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(sample_dir) / f"{table_name}.parquet").to_pylist()


def connected_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
