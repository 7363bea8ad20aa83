"""Check every job against a reference implementation on sample, edge-case and empty inputs."""

import pytest

from haulwatch.catalog import all_jobs
from tests.support.awkward_fleet import make_edge_case_tables
from tests.support.tables import write_tables
from tests.support.verdicts import assert_job_result

pytestmark = pytest.mark.side_by_side
parametrize_all_jobs = pytest.mark.parametrize(
    "job", all_jobs().values(), ids=all_jobs()
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@parametrize_all_jobs
def test_matches_reference_on_sample_data(spark, sample_dir, job):
    assert_job_result(job, job(spark, sample_dir), sample_dir)


@parametrize_all_jobs
def test_matches_reference_on_edge_cases_with_hot_key_splitting(
    as_if_large, awkward_dir, job
):
    assert_job_result(job, job(as_if_large, awkward_dir), awkward_dir)


@parametrize_all_jobs
def test_matches_reference_on_empty_tables(spark, empty_dir, job):
    assert_job_result(job, job(spark, empty_dir), empty_dir)
