"""Test that every job accepts empty input tables."""

import pytest

from gazette.jobs import JOBS
from tests.support.builders import write_tables
from tests.support.side_by_side import started_jobs


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with started_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), offices=[])
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(results, job):
    assert len(results[job].result()) == (1 if job == "catalog_header" else 0)
