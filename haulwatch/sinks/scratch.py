"""Fault-tolerant storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from haulwatch.sinks.folders import Draft, Folder

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def create_scratch_folder(spark: SparkSession) -> Draft:
    """A new folder in the shared space that the cluster names in ``spark.checkpoint.dir``."""
    folder = Draft(Folder(spark, _checkpoint_root(spark)) / "haulwatch")
    cleanup = _cleanup.get()
    return folder if cleanup is None else cleanup.enter_context(folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside this context on exit.

    DataFrames may read lazily from those folders, so they must be consumed inside the context.
    Scratch folders created outside such a context are retained.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back.

    This truncates the lineage, lets multiple consumers reuse the result and gives the planner
    accurate size statistics.
    """
    return create_scratch_folder(rows.sparkSession).write_rows(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is not None:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulwatch-"))
    return sc.getCheckpointDir()
