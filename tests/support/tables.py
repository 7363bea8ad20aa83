"""Test helpers for writing input tables, querying them with DuckDB, and comparing rows."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulwatch import schemas

Rows = list[dict]


def epoch_ms_to_datetime(ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ms)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def add_table_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet file to a table. Streaming reads process files in the order they were added."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_arriving"
    pq.write_table(_to_arrow_table(schemas.INPUT_SCHEMAS[table], rows), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:04}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables, empty unless rows are provided, and return the data directory."""
    for table in schemas.INPUT_SCHEMAS:
        add_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


class Tables:
    """DuckDB views over the input tables in a data directory."""

    def __init__(self, data_dir: str | Path):
        self._connection = duckdb.connect(config={"temp_directory": ""})
        for table in schemas.INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._connection.sql(f"CREATE VIEW {table} AS FROM '{file_pattern}'")

    def sql(self, query: str) -> Rows:
        """Run a query and return its rows as dictionaries."""
        return self._connection.sql(query).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> Rows:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.select(*columns).coalesce(1).sort(*columns).collect()
    ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring row order and allowing for floating-point rounding."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _sort_rows(rows: Rows) -> list[tuple]:
    def normalize_timestamp(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(map(normalize_timestamp, row.values())) for row in rows), key=sort_key
    )


def _values_equal(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-8, abs_tol=1e-9)
    return type(mine) is type(theirs) and mine == theirs
