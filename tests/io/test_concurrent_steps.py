"""Tests that concurrent steps inherit the caller's context and propagate exceptions."""

import time
from threading import Barrier

import pytest

from haulwatch.session import run_concurrently
from haulwatch.sinks.scratch import create_scratch_folder, temporary_scratch


def test_steps_run_concurrently_and_inherit_local_properties_and_scratch_scope(spark):
    barrier = Barrier(2, timeout=30)
    context = spark.sparkContext

    def step():
        barrier.wait()
        folder = create_scratch_folder(spark)
        folder.write_text("owner", context.getLocalProperty("owner"))
        return folder

    context.setLocalProperty("owner", "caller")
    with temporary_scratch():
        folders = run_concurrently(spark, step, step)
        assert [folder.read_text("owner") for folder in folders] == ["caller", "caller"]
    assert not any(folder.exists() for folder in folders)


def test_exception_propagates_only_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
