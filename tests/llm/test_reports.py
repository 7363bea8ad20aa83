"""Check reports that can be expressed in SQL against their DuckDB reference queries."""

from pathlib import Path

import duckdb
import pytest

from haulwatch.llm import reports
from tests.support.tables import assert_same_rows, collect_dicts
from tests.support.verdicts import read_reference_sql


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "report",
    [
        reports.repeated_line_removal,
        reports.nearest_embeddings,
        reports.near_duplicate_groups,
    ],
)
def test_matches_reference_sql_on_sample_corpus(spark, sample_dir, report):
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{Path(sample_dir) / table}.parquet'"
        )
    expected = connection.sql(read_reference_sql(report)).to_arrow_table().to_pylist()
    assert_same_rows(collect_dicts(report(spark, sample_dir)), expected)
