"""Read a keyed table in parallel by splitting it into ID ranges."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_id_range(
    min_id: int, max_id: int, num_ranges: int
) -> list[tuple[int, int, int]]:
    """Split ``min_id..max_id`` evenly and return (index, first ID, last ID) per non-empty range.

    The arithmetic is exact even if the span exceeds 64 bits.
    """
    span = max_id - min_id + 1
    bounds = [
        min_id + (i * span + num_ranges - 1) // num_ranges
        for i in range(num_ranges + 1)
    ]
    ranges = enumerate(pairwise(bounds))
    return [
        (range_no, start, end - 1) for range_no, (start, end) in ranges if start < end
    ]


def read_in_ranges(
    df: DataFrame, key: str, ranges: list[tuple[int, int, int]]
) -> DataFrame:
    """Return the union of one scan per range, tagged with ``range_no``.

    Each range's bounds are pushed down to its scan, so a database receives one query per range.
    """
    scans = (
        df.where(F.col(key).between(first_id, last_id)).withColumn(
            "range_no", F.lit(range_no)
        )
        for range_no, first_id, last_id in ranges
    )
    return reduce(DataFrame.unionByName, scans)
