"""SparkSession utilities. All jobs also accept a caller-provided session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "haulwatch",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site for every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small to reuse all generated classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster size come from ``config`` or spark-submit."""
    return SparkSession.builder.config(map={**DEFAULTS, **(config or {})}).getOrCreate()


def fork_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Create a session with isolated temp views and config.

    The config is copied from ``spark``, then overridden by ``options``.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name) or name.startswith("spark.haulwatch."):
            session.conf.set(name, value)
    for name, value in options.items():
        session.conf.set(name, value)
    return session


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set each SQL option that is not already set on the session."""
    for name, value in options.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    Steps inherit the caller's job group and scratch space. If one fails, the others finish before
    its exception is raised, so no writes are in flight while the caller cleans up.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
