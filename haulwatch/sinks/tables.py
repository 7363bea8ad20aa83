"""Parquet sink tables for streaming jobs, with one folder per micro-batch.

A micro-batch retried after a failure skips the write if its folder exists and reads the tables as
they were ``before`` it, which gives exactly-once semantics. Each batch writes only its own rows or
changes, regardless of table size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwatch.sinks.folders import Folder

BATCH = "batch="
MERGED = "_merged"
MERGE_FAN_IN = 16
# Cap the compaction levels of tables that grow with the feed, so no batch rewrites a whole table.
MERGE_LEVELS = 2

# Half-open ``[start, end)`` ranges of ``ts``.
TimeRanges = Sequence[tuple[int, int]]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    null_cols = (
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_cols).where(F.lit(False))


class AppendTable:
    """An append-only table with tiered compaction.

    Every 16 batches are also compacted into one folder, and every 16 of those into another. Only
    tables with ``condense`` and without ``by_time`` are compacted further, because their size does
    not grow with the number of batches.

    Args:
        folder: The table location.
        schema: The table schema as a DDL string.
        by_time: Sort each file by ``ts`` so that time-range reads can skip Parquet pages.
            Partitioning by date would create many small files: incorrect clocks spread a few rows
            over many dates, and every task would write a file for each.
        condense: A function that drops obsolete rows during compaction.
        merge: Whether to compact batches. Disable for tables only read one batch at a time.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        by_time: bool = False,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        merge: bool = True,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._by_time = by_time
        self._condense = condense
        self._merge = merge

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch's rows and return a DataFrame that reads them back."""
        self.folder.publish(f"{BATCH}{batch}", lambda dest: self._write(rows, dest))
        if self._merge:
            self._merge_through(batch)
        return self.batch(batch)

    def batch(self, batch: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it was not written."""
        folder = self.folder / f"{BATCH}{batch}"
        return self._scan([folder] if folder.exists() else [])

    def last_batch(self) -> DataFrame:
        """Read the latest batch."""
        return self.batch(self._next_batch() - 1)

    def read(
        self, before: int | None = None, periods: TimeRanges | None = None
    ) -> DataFrame:
        """Read all batches, or those ``before`` a batch ID, optionally filtered by time range."""
        return self._scan(self.parts(before), periods)

    def unseen(
        self, rows: DataFrame, batch: int, key: Sequence[str] = ("log_seq",)
    ) -> DataFrame:
        """Deduplicate the log messages in ``rows`` against earlier batches by ``key``."""
        if not self.parts(batch):
            return rows
        min_seq, max_seq = rows.agg(F.min("log_seq"), F.max("log_seq")).first()
        stored_df = self.read(batch).where(
            F.col("log_seq").between(F.lit(min_seq), F.lit(max_seq))
        )
        return rows.join(stored_df, list(key), "anti")

    def parts(self, before: int | None = None, start: int = 0) -> list[Folder]:
        """Return the fewest folders that cover each batch in ``[start, before)`` exactly once.

        Folder names are derived from batch IDs, so a long-running stream never lists every batch.
        """
        parts = []
        end = self._next_batch() if before is None else before
        while end > start:
            size = self._merge_size(end)
            merged_folder = self.folder / MERGED / f"{end - size}-{end - 1}"
            if size > 1 and merged_folder.exists():
                parts.append(merged_folder)
                end -= size
            else:
                end -= 1
                if (batch_folder := self.folder / f"{BATCH}{end}").exists():
                    parts.append(batch_folder)
        return parts

    def _next_batch(self) -> int:
        return max(self.folder.numbers(BATCH), default=-1) + 1

    def _merge_through(self, batch: int) -> None:
        start = batch + 1 - self._merge_size(batch + 1)
        if start < batch:
            df = self._scan(self.parts(batch + 1, start))
            if self._condense is not None:
                df = self._condense(df)
            (self.folder / MERGED).publish(
                f"{start}-{batch}", lambda dest: self._write(df, dest)
            )

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        rows = rows.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema)
        )
        if self._by_time:
            rows = rows.sortWithinPartitions("ts")
        rows.write.parquet(folder.path)

    def _scan(
        self, folders: list[Folder], periods: TimeRanges | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return empty_dataframe(spark, self.schema.toDDL())
        df = spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
        return df if periods is None else df.where(_time_range_predicate(periods))

    def _merge_size(self, num_batches: int) -> int:
        """Return how many of the latest batches to compact once ``num_batches`` are written."""
        is_unbounded = self._by_time or self._condense is None
        size = 1
        max_size = MERGE_FAN_IN**MERGE_LEVELS if is_unbounded else num_batches
        while size < max_size and num_batches % (size * MERGE_FAN_IN) == 0:
            size *= MERGE_FAN_IN
        return size


class KeyedTable:
    """A table with one row per key, stored as a per-batch changelog.

    Args:
        key: The primary key columns. Must include ``ts`` if ``by_time`` is set.
        keep_history: Retain superseded rows during compaction, for readers of ``changes``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        by_time: bool = False,
        keep_history: bool = False,
    ):
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        condense = None if keep_history else self._last_changes
        self.changes = AppendTable(
            folder, f"{schema}, deleted boolean, changed_in bigint", by_time, condense
        )

    def upsert(self, rows: DataFrame, batch: int) -> DataFrame:
        """Upsert at most one row per key, deleting keys whose optional ``deleted`` column is true.

        Returns the batch's changes, including the ``deleted`` column.
        """
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        changes = self.changes.append(
            rows.withColumn("changed_in", F.lit(batch)), batch
        )
        return changes.drop("changed_in")

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch: int) -> DataFrame:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        key_struct = F.struct(*self.key).alias("key")
        row_struct = F.struct(*self.columns)
        diff_df = (
            old_df.select(key_struct, row_struct.alias("old"))
            .join(new_df.select(key_struct, row_struct.alias("new")), "key", "full")
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                F.coalesce("new", "old").alias("row"), F.isnull("new").alias("deleted")
            )
        )
        return self.upsert(diff_df.select("row.*", "deleted"), batch)

    def read(
        self, before: int | None = None, periods: TimeRanges | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was ``before`` a batch."""
        changes = self.changes.read(before, periods)
        if len(self.parts(before)) > 1:
            changes = self._last_changes(changes)
        return changes.where(~F.col("deleted")).select(*self.columns)

    def parts(self, before: int | None = None) -> list[Folder]:
        """Return the folders containing the changes made ``before`` a batch."""
        return self.changes.parts(before)

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc("changed_in"))
        ranked_df = changes.withColumn("_age", F.row_number().over(latest_first))
        return ranked_df.where(F.col("_age") == 1).drop("_age")


def _time_range_predicate(periods: TimeRanges) -> str:
    """Build a Parquet pushdown predicate as a balanced OR tree to limit expression depth."""
    if len(periods) > 1:
        mid = len(periods) // 2
        return f"({_time_range_predicate(periods[:mid])} OR {_time_range_predicate(periods[mid:])})"
    return (
        "".join(f"ts >= {start}L AND ts < {end}L" for start, end in periods) or "false"
    )
