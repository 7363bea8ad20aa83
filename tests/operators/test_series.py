"""Tests that sliced series match plain window functions and split hot keys into small slices."""

import pytest
from pyspark.sql import functions as F

from haulwatch import tuning
from haulwatch.operators import slicing
from haulwatch.operators.series import Series
from haulwatch.session import fork_session
from haulwatch.sinks.scratch import stage
from tests.support.tables import collect_sorted_tuples

ROWS, SLICE_ROWS = 6_000, 200
KEYS, ORDER = ["key"], ["ts", "seq"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: one key has a third of the rows, half of which share a timestamp."""
    session = fork_session(spark, {tuning.SLICE_ROWS.name: str(SLICE_ROWS)})
    return stage(
        session.range(ROWS).selectExpr(
            "if(id % 3 = 0, 'hot \"é\"', concat('k', id % 100)) AS key",
            "if(id % 6 = 0, 500, pmod(hash(id), 1000)) AS ts",
            "id AS seq",
            "if(id % 7 = 0, NULL, pmod(hash(id, 1), 50)) AS value",
        )
    )


def reference_window(function, frame=""):
    return F.expr(f"{function} OVER (PARTITION BY key ORDER BY ts, seq {frame})")


@pytest.mark.parametrize(
    "step, argument, function, frame",
    [
        ("lag", "value", "lag(value)", ""),
        ("lead", "value", "lead(value)", ""),
        (
            "running",
            (F.sum, "value"),
            "sum(value)",
            "UNBOUNDED PRECEDING AND CURRENT ROW",
        ),
        (
            "preceding",
            (F.max, "value"),
            "max(value)",
            "UNBOUNDED PRECEDING AND 1 PRECEDING",
        ),
        (
            "remaining",
            (F.min, "value"),
            "min(value)",
            "CURRENT ROW AND UNBOUNDED FOLLOWING",
        ),
    ],
)
def test_series_operation_matches_window_function(
    rows, step, argument, function, frame
):
    series = Series.of(rows, KEYS, ORDER)
    expected = rows.withColumn(
        "out", reference_window(function, frame and f"ROWS BETWEEN {frame}")
    )
    assert series.is_cut is not None
    assert collect_sorted_tuples(
        getattr(series, step)(out=argument).rows
    ) == collect_sorted_tuples(expected)


def test_lag_spans_slices_emptied_by_filter(rows):
    selective_filter = F.col("seq") % 501 == 0
    series = (
        Series.of(rows, KEYS, ORDER)
        .lag(near="seq")
        .where(selective_filter)
        .lag(far="seq")
    )
    prev_seq = reference_window("lag(seq)")
    expected = (
        rows.withColumn("near", prev_seq)
        .where(selective_filter)
        .withColumn("far", prev_seq)
    )
    assert collect_sorted_tuples(series.rows) == collect_sorted_tuples(expected)


def test_series_without_partition_keys_spans_all_rows(rows):
    running_counts = Series.of(rows, [], ["seq"]).running(count=(F.sum, F.lit(1))).rows
    assert collect_sorted_tuples(running_counts, "seq", "count") == [
        (n, n + 1) for n in range(ROWS)
    ]


def test_hot_key_is_sliced_despite_tied_timestamps(rows):
    sliced_df = slicing.Cuts.choose(rows, KEYS, ORDER).number_slices(rows)
    slice_sizes = sliced_df.groupBy(*KEYS, slicing.SLICE).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 2 * SLICE_ROWS


def test_keys_with_few_rows_are_not_sliced(rows):
    assert Series.of(rows.where("key LIKE 'k%'"), KEYS, ORDER).is_cut is None


def test_slice_count_is_capped_at_max_slices(rows, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICES", 4)
    assert 1 <= len(slicing.Cuts.choose(rows, [], ["seq"]).rows) <= 4
