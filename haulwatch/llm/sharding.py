"""Hilbert curve sharding, so that a filter on any clustering column skips most files."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, StringType

from haulwatch.functions import ColumnOrName, as_column
from haulwatch.llm.columns import (
    search_sorted,
    let,
    null_to_empty,
    pack_columns,
    record,
    unpack_columns,
)
from haulwatch.llm.prefix_sums import PrefixSums
from haulwatch.operators.series import Series
from haulwatch.sinks.scratch import stage

RECORD_OVERHEAD_BYTES = 16
POSITION_BITS = 62
# The remaining position bits hold a hash of the id, which spreads a skewed cell across tasks.
MAX_CURVE_BITS = 40
MAX_AXIS_BITS = 12


def stored_bytes(text: ColumnOrName = "text") -> Column:
    """Return a document's size in a shard: its UTF-8 length (0 if null) plus a fixed overhead."""
    return F.octet_length(null_to_empty(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    dimensions: Sequence[ColumnOrName],
    balance_by: Literal["bytes", "rows"] = "bytes",
    size: ColumnOrName | None = None,
    bits: int = 6,
) -> DataFrame:
    """Order rows along a Hilbert curve over ``dimensions`` and split them into balanced shards.

    Every row gets a unique slot, including duplicates and rows with a null ``doc_id``. Null and NaN
    sort first in their dimension. Rows in the same curve cell are ordered by a hash of ``doc_id``,
    so the result does not depend on input partitioning or order.

    Args:
        dimensions: Numeric, datetime or string columns. Each is quantised by its rank over all
            rows, so that skewed values still cover the whole axis.
        balance_by: With ``"bytes"``, each shard's size differs from the mean by at most the size
            of the largest document. With ``"rows"``, row counts differ by at most one.
        size: The size of each row, which must be positive. Defaults to :func:`stored_bytes` of
            ``text``.
        bits: Bits per dimension, giving ``2 ** bits`` buckets each.

    Returns:
        The input rows with ``curve_index``, a zero-based ``shard``, and ``slot``, the contiguous
        zero-based position within the shard. Existing columns with these names are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    if bits > MAX_AXIS_BITS or not 0 < bits * len(dimensions) <= MAX_CURVE_BITS:
        raise ValueError(
            f"use 1 to {MAX_AXIS_BITS} bits per dimension, {MAX_CURVE_BITS} in all"
        )
    weight_by_mode = {
        "bytes": stored_bytes() if size is None else as_column(size),
        "rows": F.lit(1),
    }
    axes = {
        f"axis_{i}": _to_sort_key(documents, dim) for i, dim in enumerate(dimensions)
    }
    row_weight = F.greatest(weight_by_mode[balance_by].cast("bigint"), F.lit(1))
    packed_df = pack_columns(
        documents, doc_id=F.col("doc_id"), amount=row_weight, **axes
    )
    keys_df = stage(packed_df.drop("row"))

    coords = [
        search_sorted(F.col(axis), _quantile_boundaries(keys_df, axis, bits))
        for axis in axes
    ]
    curve_index = hilbert_index(coords, bits)
    hash_bits = POSITION_BITS - bits * len(axes)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(2**hash_bits))
    sort_cols = {
        "group": F.lit(0),
        "position": F.shiftleft("curve_index", hash_bits) + salt,
        "tie": F.struct("amount", "doc_id"),
    }
    packed_df = packed_df.withColumn("curve_index", curve_index).withColumns(sort_cols)
    keys_df = keys_df.withColumn("curve_index", curve_index).withColumns(sort_cols)
    keys_df = stage(keys_df.select("amount", *sort_cols))
    prefix_sums = PrefixSums.of(keys_df)

    # Assign each row to the shard containing the midpoint of its cumulative weight range.
    total_weight = keys_df.agg(F.sum("amount")).first()[0] or 1
    doubled_midpoint = (2 * F.col("amount_before") + F.col("amount")).cast(
        "decimal(20, 0)"
    )
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(2 * total_weight)
    ).cast("int")
    by_shard = prefix_sums.add_to(keys_df).groupBy(shard.alias("shard"))
    offsets_df = F.broadcast(stage(by_shard.agg(F.min("rows_before").alias("start"))))
    sharded_df = (
        prefix_sums.add_to(packed_df)
        .withColumn("shard", shard)
        .join(offsets_df, "shard", "left")
    )
    slot = F.col("rows_before") - F.col("start")
    return unpack_columns(
        sharded_df.withColumn("slot", slot), "curve_index", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory without another shuffle.

    Each shard becomes a partition directory of Parquet files whose rows are sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a cell with coordinates below ``2 ** bits`` (Skilling, 2004)."""
    # One step per bit of each coordinate, most significant bits first.
    masks = [1 << bit for bit in reversed(range(bits))]
    axes = range(len(coords))
    steps = F.array(*(record(axis=axis, mask=mask) for mask in masks for axis in axes))

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step.axis].bitwiseAND(step.mask) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the first coordinate's low bits, or swap them with those of the current axis."""
        low_mask = step.mask - 1
        should_invert = is_bit_set(point, step)
        differing_bits = point[0].bitwiseXOR(point[step.axis]).bitwiseAND(low_mask)
        flip_mask = F.when(should_invert, low_mask).otherwise(differing_bits)

        def update_coord(value: Column, axis: Column) -> Column:
            should_flip = (axis == 0) | ((axis == step.axis) & ~should_invert)
            return F.when(should_flip, value.bitwiseXOR(flip_mask)).otherwise(value)

        return F.transform(point, update_coord)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + is_bit_set(point, step).cast("int")) % 2

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    return let(
        F.aggregate(steps, F.array(*coords).cast("array<int>"), invert_or_swap),
        decode_gray_code,
    )


def _to_sort_key(documents: DataFrame, dimension: ColumnOrName) -> Column:
    """Convert a dimension to a string or numeric sort key, replacing NaN with null."""
    column = as_column(dimension)
    data_type = documents.select(dimension).schema[0].dataType
    if isinstance(data_type, StringType):
        return column
    numeric = (
        column.cast("timestamp") if isinstance(data_type, DatetimeType) else column
    ).cast("double")
    return F.nanvl(numeric, F.lit(None))


def _quantile_boundaries(keys_df: DataFrame, axis: str, bits: int) -> Column:
    """For each bucket from 1, return the smallest value whose midrank is in that bucket or above."""
    non_null_df = keys_df.where(F.isnotnull(axis))
    counts_df = stage(non_null_df.groupBy(axis).count())
    cumulative_df = (
        Series.of(counts_df, [], [axis]).running(up_to=(F.sum, "count")).rows
    )
    quantile = (F.col("up_to") - F.col("count") / 2) / max(non_null_df.count(), 1)
    bucket_mins_df = cumulative_df.groupBy(F.floor(quantile * 2**bits)).agg(F.min(axis))
    boundaries = []
    for bucket, value in sorted(bucket_mins_df.collect()):
        boundaries += [value] * (bucket - len(boundaries))
    return F.lit(boundaries).cast(f"array<{dict(keys_df.dtypes)[axis]}>")
