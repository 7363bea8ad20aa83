"""Validate a job's result against its reference SQL, brute-force implementation or invariant checks."""

import importlib
import importlib.util
from pathlib import Path

from pyspark.sql import DataFrame

from haulwatch.catalog import Job
from tests.support import brute_force, guarantees
from tests.support.tables import Tables, assert_same_rows, collect_dicts


def read_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL from its companion ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_job_result(job: Job, result_df: DataFrame, data_dir: str | Path) -> None:
    """Assert that ``result_df`` is a correct output of the job for the input tables in ``data_dir``."""
    rows = collect_dicts(result_df)
    tables = Tables(data_dir)
    if sql := read_reference_sql(job):
        assert_same_rows(rows, tables.sql(sql))
    elif hasattr(brute_force, job.__name__):
        assert_same_rows(rows, getattr(brute_force, job.__name__)(tables))
    else:
        getattr(guarantees, job.__name__)(rows, tables)
