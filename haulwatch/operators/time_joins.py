"""Temporal joins that avoid materializing candidate row pairs.

The left rows (probes) and right rows (events) are unioned and sorted into one series per key, and
results are computed as running aggregates. The cost is one sort, regardless of event density.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column, floor_div, is_true
from haulwatch.operators.series import Series, AggregateSpec, merge_partial_aggregates
from haulwatch.sinks.scratch import stage

# An integer timestamp and a numeric tiebreaker for rows with the same key and timestamp.
TimeKey = tuple[ColumnOrName, ColumnOrName]

DEVICE_TIME: TimeKey = ("ts", "log_seq")
# Sort order at equal timestamps: events, probes, then time-shifted copies of earlier events (ECHO).
EVENT, PROBE, ECHO = 0, 1, 2
SORT_COLUMNS = ("_time", "_role", "_tie")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    values: Sequence[ColumnOrName],
    probe_time: TimeKey = DEVICE_TIME,
    event_time: TimeKey = DEVICE_TIME,
) -> DataFrame:
    """Add ``values`` from the key's latest event at or before each probe; null if none matches."""
    event_rows = events.select(
        *keys, F.struct(*values).alias("_values"), *_sort_key_columns(event_time, EVENT)
    )
    series = _interleave(
        probes.select("*", *_sort_key_columns(probe_time, PROBE)), event_rows, keys
    )
    candidate = _value_for_role(EVENT, F.struct("_time", "_tie", "_values"))
    return _filter_probes(series.running(_last=(F.max, candidate))).select(
        *probes.columns, "_last._values.*"
    )


def closest(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    values: Sequence[ColumnOrName],
    within_ms: int,
) -> DataFrame:
    """Add ``values`` from the key's event nearest to each probe's ``ts``; null if none is in range.

    Ties go to the event with the smallest (``ts``, ``log_seq``). Only events in the time blocks
    around a probe are sorted.
    """
    probes = stage(probes)
    probe_blocks = find_overlapping_blocks(
        probes, keys, (-within_ms, within_ms), within_ms
    )
    events = stage(filter_to_blocks(events, probe_blocks, within_ms))
    event_rows = events.select(
        *keys,
        F.struct(*values).alias("_values"),
        *_sort_key_columns(DEVICE_TIME, EVENT),
    )
    backward_candidate = F.struct("_time", F.bitwise_not("_tie"), "_values")
    forward_candidate = F.struct("_time", "_tie", "_values")
    series = (
        _interleave(
            probes.select("*", *_sort_key_columns(DEVICE_TIME, PROBE)), event_rows, keys
        )
        .running(_last=(F.max, _value_for_role(EVENT, backward_candidate)))
        .remaining(_next=(F.min, _value_for_role(EVENT, forward_candidate)))
    )
    prev_gap_ms = F.col("_time") - F.col("_last._time")
    next_gap_ms = F.col("_next._time") - F.col("_time")
    nearest = F.when(
        (prev_gap_ms <= within_ms) & ~is_true(next_gap_ms < prev_gap_ms),
        F.col("_last._values"),
    ).when(next_gap_ms <= within_ms, F.col("_next._values"))
    return (
        _filter_probes(series)
        .withColumn("_chosen", nearest)
        .select(*probes.columns, "_chosen.*")
    )


def add_trailing_aggregates(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ages_ms: tuple[int, int],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add aggregates over the key's events whose age at the probe is within ``ages_ms``, inclusive.

    Time is split into blocks of the window length, so each window is a prefix of one block plus a
    suffix of the previous one. Each event is duplicated one block later; a running aggregate then
    covers the prefix and a reverse one covers the suffix. Aggregates are null for an empty window.
    """
    min_age_ms, max_age_ms = ages_ms
    window_ms = max_age_ms - min_age_ms
    measures = [
        as_column(column).alias(name) for name, (_, column) in aggregates.items()
    ]
    duplicated = events.withColumn(
        "_role", F.explode(F.array(F.lit(EVENT), F.lit(ECHO)))
    )
    shifted_ts = F.col("ts") + F.when(F.col("_role") == ECHO, window_ms).otherwise(0)
    event_rows = duplicated.select(
        *keys, *measures, *_sort_key_columns((shifted_ts, "log_seq"), F.col("_role"))
    )
    probe_rows = probes.select(
        "*", *_sort_key_columns((F.col("ts") - min_age_ms, "log_seq"), PROBE)
    )

    def aggregates_for_role(role: int) -> dict[str, AggregateSpec]:
        return {
            f"_{name}_{role}": (agg_fn, _value_for_role(role, F.col(name)))
            for name, (agg_fn, _) in aggregates.items()
        }

    block = floor_div("_time", window_ms)
    series = _interleave(
        probe_rows.withColumn("_block", block),
        event_rows.withColumn("_block", block),
        [*keys, "_block"],
    )
    merged_aggs = (
        merge_partial_aggregates(
            agg_fn, F.col(f"_{name}_{EVENT}"), F.col(f"_{name}_{ECHO}")
        ).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    )
    series = series.running(**aggregates_for_role(EVENT)).where(F.col("_role") != EVENT)
    return _filter_probes(series.remaining(**aggregates_for_role(ECHO))).select(
        *probes.columns, *merged_aggs
    )


def find_overlapping_blocks(
    df: DataFrame, keys: Sequence[str], offsets_ms: tuple[int, int], block_ms: int
) -> DataFrame:
    """Return each key's time blocks (``block_start``) that overlap ``offsets_ms`` around any row."""
    first_block, last_block = (
        _block_start(F.col("ts") + offset, block_ms) for offset in offsets_ms
    )
    block_starts = F.explode(
        F.sequence(first_block, last_block, F.lit(block_ms))
    ).alias("block_start")
    return stage(df.select(*keys, block_starts).distinct())


def filter_to_blocks(df: DataFrame, blocks: DataFrame, block_ms: int) -> DataFrame:
    """Return the rows that fall in one of their key's ``blocks``."""
    with_block_start = df.withColumn("block_start", _block_start("ts", block_ms))
    return with_block_start.join(blocks, blocks.columns, "semi").select(*df.columns)


def _block_start(ts: ColumnOrName, block_ms: int) -> Column:
    return floor_div(ts, block_ms) * block_ms


def _sort_key_columns(time_key: TimeKey, role: int | Column) -> list[Column]:
    time, tiebreaker = map(as_column, time_key)
    return [time.alias("_time"), F.lit(role).alias("_role"), tiebreaker.alias("_tie")]


def _interleave(probes: DataFrame, events: DataFrame, keys: Sequence[str]) -> Series:
    return Series.of(
        probes.unionByName(events, allowMissingColumns=True), keys, SORT_COLUMNS
    )


def _value_for_role(role: int, value: Column) -> Column:
    return F.when(F.col("_role") == role, value)


def _filter_probes(series: Series) -> DataFrame:
    return series.rows.where(F.col("_role") == PROBE)
