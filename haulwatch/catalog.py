"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulwatch.settings import Settings

Job = Callable[[SparkSession, Settings | str], DataFrame]

JOB_PACKAGES = ("haulwatch.plans", "haulwatch.streaming", "haulwatch.models")

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, settings)`` function as a job under its function name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for pkg in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(pkg).__path__, f"{pkg}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
