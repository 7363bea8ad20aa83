"""Computes prefix sums over groups of any size while keeping tasks balanced.

Rows are range-partitioned into blocks at quantiles. Each block computes its own running sum, offset
by the totals of the preceding blocks. Boundaries and totals come from a narrow projection, so the
full rows, which may contain whole documents, are shuffled only once.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulwatch.llm.columns import search_sorted, record
from haulwatch.sinks.scratch import stage
from haulwatch.tuning import SHUFFLE_PARTITIONS

BLOCKS_PER_TASK = 8
MAX_BLOCKS = 2**18


@dataclass(frozen=True)
class PrefixSums:
    """Prefix sums of the ``amount`` column per ``group``, ordered by ``position`` and then ``tie``.

    Of these columns, only ``tie`` may be null. ``position`` must be a high-cardinality bigint, and
    ``amount`` must have an exact numeric type so that sums do not depend on block boundaries.
    """

    _block: Column
    _earlier_blocks: DataFrame

    @classmethod
    def of(cls, projection: DataFrame, bulk: str = "amount") -> "PrefixSums":
        """Compute block boundaries and offsets from a projection that is cheap to read.

        Args:
            bulk: The column holding the size of the full row. Each block gets at most about twice
                its share of the total size or row count.
        """
        mean_size = float(projection.agg(F.avg(bulk)).first()[0] or 1)
        repeated_positions = F.array_repeat(
            "position", (F.col(bulk) / mean_size).cast("int") + 1
        )
        weighted = projection.select(F.explode(repeated_positions).alias("position"))
        num_blocks = min(
            MAX_BLOCKS,
            BLOCKS_PER_TASK * SHUFFLE_PARTITIONS.get(projection.sparkSession),
        )
        quantiles = _literal_array(
            f"{i / num_blocks:.9f}D" for i in range(1, num_blocks)
        )
        bounds = weighted.agg(
            F.percentile_approx("position", quantiles, 4 * num_blocks)
        ).first()[0]
        block = search_sorted(
            F.col("position"), _literal_array(f"{bound}L" for bound in bounds or [0])
        )

        totals = projection.withColumn("block", block).groupBy("group", "block")
        totals = totals.agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
        window = _preceding_rows(Window.partitionBy("group").orderBy("block"))
        amount = F.zeroifnull(F.sum("amount").over(window)).cast(
            projection.schema["amount"].dataType
        )
        offsets = record(rows=F.zeroifnull(F.sum("rows").over(window)), amount=amount)
        return cls(
            block, stage(totals.select("group", "block", offsets.alias("carried")))
        )

    def bringing(self, groups: DataFrame) -> "PrefixSums":
        """Return a copy whose :meth:`add_to` also adds the columns of ``groups``.

        ``groups`` must have one row per ``group``. It is joined to the block offsets, which avoids
        joining the full rows on a hot key.
        """
        return PrefixSums(self._block, self._earlier_blocks.join(groups, "group"))

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``rows_before`` and ``amount_before`` to the DataFrame the projection came from."""
        df = df.withColumn("block", self._block)
        df = df.join(self._earlier_blocks, ["group", "block"], "left")
        window = _preceding_rows(
            Window.partitionBy("group", "block").orderBy("position", "tie")
        )
        amount = F.zeroifnull(F.sum("amount").over(window)).cast(
            df.schema["amount"].dataType
        )
        sums = {
            "rows_before": F.col("carried.rows") + F.count("*").over(window),
            "amount_before": F.col("carried.amount") + amount,
        }
        return df.withColumns(sums).drop("block", "carried")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _literal_array(literals: Iterable[str]) -> Column:
    """Build an array from SQL literals in a single Spark call rather than one per element."""
    return F.expr(f"array({', '.join(literals)})")
