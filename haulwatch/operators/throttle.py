"""Throttle rows per key, emitting a row only after a minimum interval since the last emitted row.

Each decision depends on the previous one, but skewed keys are still processed as parallel slices.
For every candidate entry row (the first row emitted in a slice), the slice reports when its final
cooldown would end. Following these links identifies the actual entry row of each slice.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_in_integers
from haulwatch.kernels.pacing import pick_paced, ways_through
from haulwatch.kernels.slices import SLICE_START_COLUMN
from haulwatch.operators.graph import chain_members
from haulwatch.operators.series import Series
from haulwatch.operators.time_joins import as_of_join
from haulwatch.sinks.scratch import cached


def throttle(series: Series, pause: int) -> DataFrame:
    """Keep rows at least ``pause`` apart in a series ordered by the integer timestamp ``at``."""
    is_slice_entry = F.lit(None).cast("boolean")
    if series.is_cut is not None:
        entry_seqs = _find_slice_entry_seqs(series.where(series.is_cut), pause)
        is_slice_entry = F.when(series.is_cut, is_in_integers("log_seq", entry_seqs))
    return series.assign(enters=is_slice_entry).map_batches(
        partial(pick_paced, pause=pause),
        [*series.rows.columns, "enters"],
        series.rows.schema,
    )


def _find_slice_entry_seqs(series: Series, pause: int) -> list[int]:
    """Return the ``log_seq`` of the first emitted row in each slice."""
    columns = [*series.keys, "log_seq", "at"]
    schema = f"{series.rows.select(*columns).schema.toDDL()}, {SLICE_START_COLUMN} boolean, free_at bigint"
    with cached(
        series.map_batches(partial(ways_through, pause=pause), columns, schema)
    ) as candidates:
        # Negate time for a forward as-of join: find the first candidate at or after ``free_at``.
        links = as_of_join(
            candidates,
            candidates,
            series.keys,
            [F.col("log_seq").alias("next")],
            probe_time=(-F.col("free_at"), "log_seq"),
            event_time=(-F.col("at"), F.bitwise_not("log_seq")),
        )
        slice_starts_by_key = candidates.where(F.col(SLICE_START_COLUMN)).groupBy(
            *series.keys
        )
        # Safe to collect: one row per skewed key, and there are fewer of those than slices.
        heads = slice_starts_by_key.agg(
            F.min_by("log_seq", F.struct("at", "log_seq")).alias("log_seq"),
            F.count("*").alias("slices"),
        ).collect()
        is_chain_head = is_in_integers("log_seq", (head.log_seq for head in heads))
        links = links.withColumns({"node": F.col("log_seq"), "on_chain": is_chain_head})
        return chain_members(links, most_links=max(head.slices for head in heads) - 1)
