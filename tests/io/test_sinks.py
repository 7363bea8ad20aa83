"""Tests that sinks write atomically and idempotently, and delete only their own temporary files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from haulwatch.functions.clock import DAY_MS
from haulwatch.operators.keyed import ConstraintError, require_key
from haulwatch.sinks import tables
from haulwatch.sinks.folders import Folder
from haulwatch.sinks.scratch import create_scratch_folder, stage, temporary_scratch
from haulwatch.sinks.snapshots import SnapshotTable
from haulwatch.sinks.tables import AppendTable, KeyedTable
from tests.support.tables import create_dataframe, collect_sorted_tuples

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


def test_failed_write_leaves_no_files(folder):
    def failing_write(staging_folder):
        staging_folder.write_text("half.txt", "done")
        raise OSError("storage went away")

    with pytest.raises(OSError):
        folder.publish("result", failing_write)
    assert [path for path in Path(folder.path).rglob("*") if path.is_file()] == []


def test_published_file_is_not_overwritten(folder):
    folder.write_text("note", "first é")
    folder.write_text("note", "second")
    assert folder.read_text("note") == "first é"


def test_snapshot_can_be_derived_from_previous_version(spark, folder):
    table = SnapshotTable(folder)
    table.replace(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    table.replace(
        table.read().union(create_dataframe(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
    )
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(None, "a")], [(1, None)]])
def test_snapshot_violating_constraints_is_not_published(spark, folder, rows):
    table = SnapshotTable(folder)
    with pytest.raises(ConstraintError):
        table.replace(
            create_dataframe(spark, KEY_VALUE_SCHEMA, rows),
            verify=lambda df: require_key(df, "k", ["v"]),
        )
    assert not table.exists()


def test_append_is_idempotent_and_read_before_excludes_current_batch(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    for batch_id, value in [(0, "a"), (1, "b"), (1, "again")]:
        table.append(
            create_dataframe(spark, KEY_VALUE_SCHEMA, [(batch_id, value)]), batch_id
        )
    assert collect_sorted_tuples(table.read()) == [(0, "a"), (1, "b")]
    assert collect_sorted_tuples(table.read(before=1)) == [(0, "a")]


def test_time_range_filter_is_pushed_down(spark, folder, capsys):
    table = AppendTable(folder, "ts bigint", by_time=True)
    table.append(
        create_dataframe(spark, "ts bigint", [(0,), (DAY_MS,), (2 * DAY_MS,)]), batch=0
    )
    second_day_df = table.read(periods=[(1, 5), (DAY_MS, 2 * DAY_MS)])
    assert collect_sorted_tuples(second_day_df) == [(DAY_MS,)]
    second_day_df.explain("formatted")
    assert (
        f"And(GreaterThanOrEqual(ts,{DAY_MS}),LessThan(ts," in capsys.readouterr().out
    )
    assert collect_sorted_tuples(table.read(periods=[])) == []


def test_multi_date_batch_writes_one_sorted_file_per_task(spark, folder):
    unsorted_df = spark.range(50, numPartitions=1).selectExpr(
        f"id * 37 % 50 * {DAY_MS} AS ts"
    )
    stored_df = AppendTable(folder, "ts bigint", by_time=True).append(
        unsorted_df, batch=0
    )
    assert len(stored_df.inputFiles()) == 1
    assert [row.ts for row in stored_df.collect()] == list(
        range(0, 50 * DAY_MS, DAY_MS)
    )


def test_compaction_keeps_latest_change_per_key(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, key=["k"])
    changes = [(1, "a"), (2, "b"), (1, "c"), (3, "d"), (2, None), (3, None), (3, "e")]
    for batch_id, (key, value) in enumerate(changes):
        table.upsert(
            create_dataframe(
                spark, f"{KEY_VALUE_SCHEMA}, deleted boolean", [(key, value, not value)]
            ),
            batch_id,
        )
    assert {Path(part.path).name for part in table.parts()} == {"0-3", "4-5", "batch=6"}
    assert collect_sorted_tuples(table.read()) == [(1, "c"), (3, "e")]
    assert collect_sorted_tuples(table.read(before=3)) == [(1, "c"), (2, "b")]


def test_compaction_does_not_rewrite_entire_growing_table(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = AppendTable(folder, "id bigint")
    for batch_id in range(8):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert {Path(part.path).name for part in table.parts()} == {"0-3", "4-7"}
    assert collect_sorted_tuples(table.read()) == [(batch_id,) for batch_id in range(8)]


def test_replace_writes_only_changed_rows(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, key=["k"])
    table.upsert(
        create_dataframe(
            spark, KEY_VALUE_SCHEMA, [(None, "same"), (1, "old"), (2, "gone")]
        ),
        batch=0,
    )
    new_rows = [(None, "same"), (1, "new"), (3, None)]
    changes_df = table.replace(
        table.read(), create_dataframe(spark, KEY_VALUE_SCHEMA, new_rows), batch=1
    )
    assert collect_sorted_tuples(changes_df) == [
        (1, "new", False),
        (2, "gone", True),
        (3, None, False),
    ]
    assert collect_sorted_tuples(table.read()) == new_rows


def test_temporary_scratch_deletes_only_its_own_folders(spark):
    def get_input_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_input_dir(stage(spark.range(1)))
    with temporary_scratch():
        temp_dir = get_input_dir(stage(spark.range(1)))
    assert outer_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not temp_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
