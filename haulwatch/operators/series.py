"""Ordered per-key operations that stay parallel under data skew.

A plain window sends all rows of a key to one task, and adaptive query execution does not split it.
This module splits skewed keys into slices and runs windows per slice. Cross-slice state, such as a
running total, is joined from a carry table with one row per slice. Without skewed keys, every step
is a plain window. All steps share one shuffle of the rows; computing a carry rescans skewed keys.

Example::

    Series.of(fixes, keys=["vehicle_id"], order=["ts", "log_seq"])
        .lag(prev_ts="ts")
        .running(fixes_so_far=(F.sum, F.lit(1)))
        .rows
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwatch.functions import ColumnOrName
from haulwatch.kernels.slices import SLICE_START_COLUMN, apply_to_whole_slices
from haulwatch.operators.slicing import SLICE, Cuts

# An aggregate function with mergeable partial results (F.sum, F.min or F.max) and its input column.
AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def merge_partial_aggregates(
    agg_fn: Callable[[ColumnOrName], Column], left: Column, right: Column
) -> Column:
    """Merge two partial aggregates, either of which may be null."""
    if agg_fn is F.sum:
        return F.coalesce(left + right, left, right)
    return {F.min: F.least, F.max: F.greatest}[agg_fn](left, right)


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key. Create with :meth:`of` and read the result from :attr:`rows`.

    Calling the constructor directly skips slicing, for kernels that need all rows of a key.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _cuts: Cuts | None = None
    # Until a step filters or shuffles the rows, boundary rows can be duplicated at no extra cost.
    _untouched: bool = True

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Sample ``df`` and split skewed keys into slices. Without keys, all rows form one series.

        Key and order columns must be non-null numbers or strings. Rows that tie on all of them stay
        in one slice, in unspecified order. ``df`` is evaluated more than once, so it must be
        deterministic.
        """
        boundaries = Cuts.choose(df, keys, order)
        return cls(
            boundaries.number_slices(df) if boundaries else df,
            tuple(keys),
            tuple(order),
            boundaries,
        )

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including all columns added so far."""
        return self._rows.drop(SLICE)

    @property
    def is_cut(self) -> Column | None:
        """A predicate matching the rows of sliced keys, or None if no key was sliced."""
        return self._cuts.is_long_key if self._cuts else None

    @property
    def cuts(self) -> int:
        """The number of slice boundaries across all keys."""
        return len(self._cuts.rows) if self._cuts else 0

    def assign(self, **columns: Column) -> "Series":
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def where(self, condition: Column) -> "Series":
        """Filter the rows seen by subsequent steps."""
        return self._then(self._rows.where(condition))

    def lag(self, **columns: str) -> "Series":
        """Add columns of the previous row, as ``new_name="column"``; null for a key's first row.

        This is cheapest as the first step, where it needs no carry table.
        """
        if self._cuts and self._untouched:
            return self._lag_by_overlap(columns)
        return self._shift(columns, F.lag, F.max_by)

    def lead(self, **columns: str) -> "Series":
        """Add columns of the next row, as ``new_name="column"``; null for a key's last row."""
        return self._shift(columns, F.lead, F.min_by)

    def running(self, **aggregates: AggregateSpec) -> "Series":
        """Add aggregates over the current row and all preceding rows of its key."""
        return self._accumulate(aggregates, F.asc, own_row=True)

    def preceding(self, **aggregates: AggregateSpec) -> "Series":
        """Add aggregates over all preceding rows of the same key; null for a key's first row."""
        return self._accumulate(aggregates, F.asc, own_row=False)

    def remaining(self, **aggregates: AggregateSpec) -> "Series":
        """Add aggregates over the current row and all following rows of its key."""
        return self._accumulate(aggregates, F.desc, own_row=True)

    def map_batches(
        self,
        kernel: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        columns: Sequence[str],
        schema: StructType | str,
        max_slice_rows: int | None = None,
    ) -> DataFrame:
        """Stream ``columns`` through a kernel in order, flagging the first row of each slice.

        Args:
            max_slice_rows: Split slices to at most this size, for kernels that can restart anywhere.
        """
        index = F.row_number().over(self._within_slice()) - 1
        is_slice_start = (index % max_slice_rows if max_slice_rows else index) == 0
        flagged = self._rows.withColumn(SLICE_START_COLUMN, is_slice_start)
        ordered = flagged.sortWithinPartitions(*self._slice_keys, *self.order)
        return ordered.select(*columns, SLICE_START_COLUMN).mapInArrow(kernel, schema)

    def map_slices(
        self,
        kernel: Callable[[pa.Table], pa.Table],
        columns: Sequence[str],
        schema: StructType | str,
        max_slice_rows: int | None = None,
    ) -> DataFrame:
        """Like :meth:`map_batches`, but pass the kernel Arrow tables of complete slices."""
        batch_kernel = partial(apply_to_whole_slices, kernel)
        return self.map_batches(batch_kernel, columns, schema, max_slice_rows)

    def _then(self, df: DataFrame) -> "Series":
        return replace(self, _rows=df, _untouched=False)

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, SLICE] if self._cuts else [*self.keys]

    def _within_slice(self, direction: Callable = F.asc) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(
            *map(direction, self.order)
        )

    def _across_slices(self, direction: Callable = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(SLICE))

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self._rows.where(self.is_cut).groupBy(*self._slice_keys).agg(*aggregates)

    def _carry_in(
        self, df: DataFrame, carry_df: DataFrame, columns: Mapping[str, Column]
    ) -> "Series":
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        carry_df = F.broadcast(carry_df.select(*self._slice_keys, "_carry"))
        joined = df.join(carry_df, self._slice_keys, "left")
        return self._then(joined.withColumns(columns).drop("_carry", "_at_edge"))

    def _lag_by_overlap(self, columns: Mapping[str, str]) -> "Series":
        """Compute lags by temporarily duplicating each slice's last row into the next slice."""
        window = self._within_slice()
        slice_offsets = F.when(self._cuts.ends_slice(), F.lit([0, 1])).otherwise(
            F.lit([0])
        )
        return self._then(
            self._rows.withColumn("_step", F.explode(slice_offsets))
            .withColumn(SLICE, F.col(SLICE) + F.col("_step"))
            .withColumns(
                {name: F.lag(column).over(window) for name, column in columns.items()}
            )
            .where(F.col("_step") == 0)
            .drop("_step")
        )

    def _shift(
        self, columns: Mapping[str, str], shift_fn: Callable, boundary_fn: Callable
    ) -> "Series":
        window = self._within_slice()
        shifted = {
            name: shift_fn(column).over(window) for name, column in columns.items()
        }
        if not self._cuts:
            return self.assign(**shifted)
        is_boundary = shift_fn(self.order[0]).over(window).isNull()
        values = F.struct(
            *(F.col(column).alias(name) for name, column in columns.items())
        )
        boundary_rows = self._per_slice(
            boundary_fn(values, F.struct(*self.order)).alias("_edge")
        )
        return self._carry_in(
            self._rows.withColumns({**shifted, "_at_edge": is_boundary}),
            boundary_rows.withColumn(
                "_carry", shift_fn("_edge").over(self._across_slices())
            ),
            {
                name: F.when(F.col("_at_edge"), F.col("_carry")[name]).otherwise(
                    F.col(name)
                )
                for name in columns
            },
        )

    def _accumulate(
        self,
        aggregates: Mapping[str, AggregateSpec],
        direction: Callable,
        own_row: bool,
    ) -> "Series":
        frame_end = Window.currentRow if own_row else -1
        window = self._within_slice(direction).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        local_aggs = {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
        if not self._cuts:
            return self.assign(**local_aggs)
        slice_aggs = self._per_slice(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        carry_window = self._across_slices(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = (
            agg_fn(name).over(carry_window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
        return self._carry_in(
            self._rows.withColumns(local_aggs),
            slice_aggs.withColumn("_carry", F.struct(*carry)),
            {
                name: merge_partial_aggregates(
                    agg_fn, F.col(name), F.col("_carry")[name]
                )
                for name, (agg_fn, _) in aggregates.items()
            },
        )
