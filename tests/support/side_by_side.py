"""Run a test module's jobs concurrently, since planning and scheduling dominate runtime on small inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from gazette.jobs import JOBS

MAX_CONCURRENT_JOBS = 5


@contextmanager
def started_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit every job named by a ``job`` parameter of the module's selected tests.

    Yield futures keyed by job name, each resolving to an Arrow table.
    """
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    job_names = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.callspec.params
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)
