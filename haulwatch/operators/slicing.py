"""Detect skewed keys that are too large for one task and split them into similarly sized slices.

Slice boundaries come from a small sample, so they follow the data distribution even if all rows of
a key have the same timestamp. They affect only how the work is partitioned, never the result.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from haulwatch.functions import is_true
from haulwatch.sinks.scratch import cached
from haulwatch.tuning import SHUFFLE_PARTITIONS, SLICE_ROWS

SLICE = "_slice"
SAMPLES_PER_SLICE = 16
# Caps on the slice count; once reached, slices exceed their target size instead. This bounds the
# collected sample and every table with one row per slice, regardless of input size.
SLICES_PER_TASK = 32
MAX_SLICES = 32_768


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries in ascending order. Each is the inclusive upper bound of a slice.

    Attributes:
        keys: The key columns.
        position: The schema of the key and order columns.
        rows: The key and order values of each boundary, with its key hash.
    """

    keys: Sequence[str]
    position: StructType
    rows: Sequence[Row]

    @classmethod
    def choose(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Cuts | None":
        """Sample ``rows`` and choose boundaries for skewed keys; return None if there are none."""
        positions = rows.select(*keys, *order)
        sample = _sample_positions(positions.withColumn("_key", _key_hash(keys)))
        boundaries = []
        for _, group in groupby(sorted(set(sample)), key=itemgetter("_key")):
            key_sample = list(group)
            num_slices = round(len(key_sample) / SAMPLES_PER_SLICE)
            boundaries += [
                key_sample[len(key_sample) * i // num_slices]
                for i in range(1, num_slices)
            ]
        return cls(keys, positions.schema, boundaries) if boundaries else None

    @cached_property
    def is_long_key(self) -> Column:
        """Whether a row belongs to a skewed key that is split into slices."""
        return _key_hash(self.keys).isin(
            sorted({boundary["_key"] for boundary in self.rows})
        )

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries before it, or 0 for unsliced keys.

        This runs as a binary search in generated code, resolving one bit of the ID per step.
        """
        slice_id = F.col(SLICE)
        rows = rows.withColumns(
            {SLICE: F.when(self.is_long_key, 0), "_here": self._here()}
        )
        for bit in reversed(range(len(self.rows).bit_length())):
            midpoint = self._cut_at(slice_id, self.rows[2**bit - 1 :: 2 ** (bit + 1)])
            rows = rows.withColumn(
                SLICE, slice_id * 2 + is_true(midpoint < F.col("_here")).cast("int")
            )
        return rows.withColumn(SLICE, F.coalesce(slice_id, F.lit(0))).drop("_here")

    def ends_slice(self) -> Column:
        """Return whether a row is a slice boundary. Slice IDs must already be assigned."""
        return self.is_long_key & (
            self._cut_at(F.col(SLICE), self.rows) == self._here()
        )

    def _here(self) -> Column:
        return F.struct(*self.position.names)

    def _cut_at(self, index: Column, boundaries: Sequence[Row]) -> Column:
        # A single JSON literal is sent to Spark in one call and parsed once during query planning.
        boundaries_json = json.dumps(
            [dict(zip(self.position.names, row)) for row in boundaries]
        )
        return F.get(
            F.from_json(F.lit(boundaries_json), ArrayType(self.position)), index
        )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _sample_positions(positions: DataFrame) -> list[Row]:
    """Collect a sample of about ``SAMPLES_PER_SLICE`` rows per expected slice."""
    spark = positions.sparkSession
    max_slices = min(MAX_SLICES, SLICES_PER_TASK * SHUFFLE_PARTITIONS.get(spark))
    fraction = min(1.0, SAMPLES_PER_SLICE / SLICE_ROWS.get(spark))
    with cached(positions.sample(fraction, seed=1)) as sample_df:
        sample_size = sample_df.count()
        if sample_size <= SAMPLES_PER_SLICE:
            return []
        return sample_df.sample(
            min(1.0, max_slices * SAMPLES_PER_SLICE / sample_size), seed=2
        ).collect()
