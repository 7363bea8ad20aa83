"""The shared Spark sessions and data directories, and the ``side_by_side`` marker."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulwatch import build_session, tuning
from haulwatch.session import fork_session

pytest.register_assert_rewrite("tests.support")

# Low thresholds, so that a few hundred rows exercise the hot-key and large-graph code paths.
LARGE_SCALE_OPTIONS = {
    tuning.SLICE_ROWS.name: "24",
    tuning.BUSY_CELL_ROWS.name: "3",
    tuning.CROWDED_CELL_ROWS.name: "4",
    tuning.SMALL_GRAPH_EDGES.name: "5",
    tuning.SHARED_GRAPH_ROWS.name: "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
MAX_CONCURRENT_CASES = 5
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Small jobs finish before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Far from UTC, to expose any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session that uses the large-scale partitioning strategies on small inputs."""
    return fork_session(spark, LARGE_SCALE_OPTIONS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all selected cases of a ``side_by_side`` test concurrently when the first is called.

    Small jobs mostly wait for Spark planning and scheduling, so several fit on one machine.
    The cases share their fixtures, and each reports its own outcome.
    """
    if pyfuncitem.get_closest_marker("side_by_side") is None:
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        test = pyfuncitem.obj
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test).parameters
        }
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for case in pyfuncitem.session.items:
                if case.obj is test:
                    case.stash[OUTCOME_KEY] = pool.submit(
                        test, **shared_args | case.callspec.params
                    )
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
