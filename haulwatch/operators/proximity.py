"""Spatial distance joins, implemented as equi-joins on a 3D Cartesian grid of cubic cells.

Probes have ``lat`` and ``lon``; targets have ``to_lat`` and ``to_lon``. Each probe is assigned to
one cell, and each target is replicated to every cell within the radius (three or four on average,
eight at most). Each nearby pair is therefore matched exactly once, including at the poles and the
antimeridian.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_in_integers
from haulwatch.functions.geo import KM_PER_DEGREE, cartesian_km, haversine_km
from haulwatch.operators.keyed import get_top_n_per_key
from haulwatch.sinks.scratch import stage
from haulwatch.tuning import BUSY_CELL_ROWS, CROWDED_CELL_ROWS, SHUFFLE_PARTITIONS

CELL_COLUMN = "_cell"
# Cell edge length, as a multiple of the search radius.
CELL_RADII = 4
# Prevents floating-point error in the grid from dropping a pair that is exactly one radius apart.
TOLERANCE_KM = 1e-6

SAMPLES_PER_HOT_CELL = 20
# Only this many of the largest cells are considered; the rest hold too few rows to need salting.
MAX_HOT_CELLS = 2_000
SALTS_PER_TASK = 4
MAX_SALTED_TASKS = 1_024

# In dense cells, the radius is repeatedly divided by this factor, but never below the minimum.
RADIUS_STEP = 8
MIN_RADIUS_KM = 1e-4


@dataclass(frozen=True)
class Neighbourhood:
    """Criteria for matching a probe to nearby targets.

    Attributes:
        radius_km: The maximum great-circle distance.
        on: Additional equi-join keys.
        condition: An optional extra join condition.
    """

    radius_km: float
    on: Sequence[str] = ()
    condition: Column | None = None

    def pairs(
        self, probes: DataFrame, targets: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join each probe to every target in its neighbourhood and add their ``distance_km``.

        All pairs for a probe have the same ``CELL_COLUMN`` value. To aggregate them without another
        shuffle, include that column and the ``on`` columns in the grouping key.
        """
        probes = probes.withColumn(CELL_COLUMN, self._cell("lat", "lon"))
        probes, targets = _salt_hot_cells(probes, self._copy_to_cells(targets))
        key_aliases = {name: f"_to_{name}" for name in (*self.on, CELL_COLUMN)}
        distance = haversine_km("lat", "lon", "to_lat", "to_lon")
        join_conditions = [
            *(
                F.col(probe_col) == F.col(target_col)
                for probe_col, target_col in key_aliases.items()
            ),
            F.abs(F.col("lat") - F.col("to_lat"))
            <= (self.radius_km + TOLERANCE_KM) / KM_PER_DEGREE,
            *([] if self.condition is None else [self.condition]),
            distance <= self.radius_km,
        ]
        joined = probes.join(
            targets.withColumnsRenamed(key_aliases), join_conditions, how
        )
        return joined.withColumn("distance_km", distance).drop(*key_aliases.values())

    def nearest(
        self,
        probes: DataFrame,
        targets: DataFrame,
        probe_key: Sequence[str],
        ties: Sequence[str],
        count: int = 1,
        how: str = "inner",
    ) -> DataFrame:
        """Return the ``count`` nearest targets for each probe, with a 1-based ``rank``.

        Dense cells are searched with a smaller radius first. A probe that finds enough targets
        there already has its nearest neighbours, so only probes on the edge of a dense area need
        the full-radius search. ``condition`` may exclude at most one target per location, such as
        the probe itself.

        Args:
            probe_key: The columns that uniquely identify a probe.
            ties: Target columns used to break ties between equal distances.
            how: The join type. ``"left"`` keeps unmatched probes, with null target columns.
        """

        def find_nearest(probes: DataFrame, targets: DataFrame) -> DataFrame:
            pairs = self.pairs(probes, targets, how)
            partition_cols = {*probe_key, *self.on, CELL_COLUMN}
            return get_top_n_per_key(
                pairs, sorted(partition_cols), ["distance_km", *ties], count
            ).drop(CELL_COLUMN)

        dense_cells = self._crowded_cells(targets)
        if dense_cells is None:
            return find_nearest(probes, targets)

        # Prune co-located targets: only the first count + 1 in tie-break order can be selected.
        location_cols = [*self.on, "to_lat", "to_lon"]
        targets = stage(
            get_top_n_per_key(targets, location_cols, ties, count + 1).drop("rank")
        )
        dense_probes = probes.join(
            dense_cells, self._cell("lat", "lon") == F.col(CELL_COLUMN), "semi"
        )
        narrowed = replace(self, radius_km=self.radius_km / RADIUS_STEP)
        matches = stage(
            narrowed.nearest(stage(dense_probes), targets, probe_key, ties, count)
        )
        resolved_keys = matches.where(F.col("rank") == count).select(*probe_key)
        unresolved = stage(probes.join(resolved_keys, list(probe_key), "anti"))
        return find_nearest(unresolved, targets).unionByName(
            matches.join(resolved_keys, list(probe_key), "semi")
        )

    def _index(self, coordinate_km: Column) -> Column:
        return F.floor(coordinate_km / (CELL_RADII * self.radius_km))

    def _cell(self, lat: str, lon: str) -> Column:
        return F.xxhash64(*self.on, *map(self._index, cartesian_km(lat, lon)))

    def _copy_to_cells(self, targets: DataFrame) -> DataFrame:
        buffer_km = self.radius_km + TOLERANCE_KM
        axes = ("_x", "_y", "_z")
        targets = targets.withColumns(dict(zip(axes, cartesian_km("to_lat", "to_lon"))))
        for axis in axes:
            indices = F.sequence(
                self._index(F.col(axis) - buffer_km),
                self._index(F.col(axis) + buffer_km),
            )
            targets = targets.withColumn(axis, F.explode(indices))
        return targets.withColumn(CELL_COLUMN, F.xxhash64(*self.on, *axes)).drop(*axes)

    def _crowded_cells(self, targets: DataFrame) -> DataFrame | None:
        if self.radius_km / RADIUS_STEP < MIN_RADIUS_KM:
            return None
        cell_counts = targets.groupBy(
            self._cell("to_lat", "to_lon").alias(CELL_COLUMN)
        ).count()
        dense_cells = cell_counts.where(
            F.col("count") > CROWDED_CELL_ROWS.get(targets.sparkSession)
        )
        return None if dense_cells.isEmpty() else stage(dense_cells.select(CELL_COLUMN))


def _salt_hot_cells(
    probes: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the probes in hot cells and replicate those cells' targets once per salt.

    Adaptive query execution detects skew from a join's input bytes, so it misses cells where few
    input rows produce many output pairs.
    """
    cells_by_salt_count = _find_hot_cells(probes)
    if not cells_by_salt_count:
        return probes, targets
    cases = (
        F.when(is_in_integers(CELL_COLUMN, cells), n)
        for n, cells in cells_by_salt_count.items()
    )
    num_salts = F.coalesce(*cases, F.lit(1))
    probe_salt = F.pmod(F.hash(*probes.columns), num_salts)
    replicated = targets.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        probes.withColumn(CELL_COLUMN, F.xxhash64(CELL_COLUMN, probe_salt)),
        replicated.withColumn(CELL_COLUMN, F.xxhash64(CELL_COLUMN, "_share")).drop(
            "_share"
        ),
    )


def _find_hot_cells(probes: DataFrame) -> dict[int, list[int]]:
    """Find hot cells by sampling and group them by salt count, rounded up to a power of two.

    A cell's salt count is proportional to its fraction of the probes in all hot cells, so the
    total is a few salts per task.
    """
    row_threshold = BUSY_CELL_ROWS.get(probes.sparkSession)
    num_tasks = min(SHUFFLE_PARTITIONS.get(probes.sparkSession), MAX_SALTED_TASKS)
    fraction = min(1.0, SAMPLES_PER_HOT_CELL / row_threshold)
    hot_cells = (
        probes.select(CELL_COLUMN)
        .sample(fraction, seed=1)
        .groupBy(CELL_COLUMN)
        .count()
        .where(F.col("count") > row_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_CELLS)
    )
    samples_per_salt = max(
        1.0, sum(size for _, size in hot_cells) / (SALTS_PER_TASK * num_tasks)
    )
    cells_by_salt_count = defaultdict(list)
    for cell, size in hot_cells:
        if size > samples_per_salt:
            cells_by_salt_count[
                2 ** math.ceil(math.log2(size / samples_per_salt))
            ].append(cell)
    return cells_by_salt_count
