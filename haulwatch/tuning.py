"""Session options that control partitioning and parallelism.

Set them like any Spark option, for instance with ``--conf`` or ``spark.conf.set``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Option(NamedTuple):
    """An integer session option."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Approximate minimum rows per slice when splitting large keys for ordered operations.
SLICE_ROWS = Option("spark.haulwatch.sliceRows", 20_000)
# Skew threshold for distance joins: cells with more probe rows than this are split across tasks.
BUSY_CELL_ROWS = Option("spark.haulwatch.busyCellRows", 2_000)
# In cells with more targets than this, nearest-neighbor search tries a smaller radius first.
CROWDED_CELL_ROWS = Option("spark.haulwatch.crowdedCellRows", 200)
# Once a graph is reduced to this many edges, the remaining work runs in a single task.
SMALL_GRAPH_EDGES = Option("spark.haulwatch.smallGraphEdges", 100_000)
# Graphs with at most this many directed edges and group members are broadcast to all search tasks.
SHARED_GRAPH_ROWS = Option("spark.haulwatch.sharedGraphRows", 3_000_000)
# Spark's built-in setting for the number of shuffle partitions.
SHUFFLE_PARTITIONS = Option("spark.sql.shuffle.partitions", 200)
