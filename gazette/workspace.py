"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gazette.files import Folder
from gazette.session import scoped_settings

logger = logging.getLogger(__name__)

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gazette-"))
    return context.getCheckpointDir()


def _generate_unique_name(purpose: str) -> str:
    return f"gazette-{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir is None:
        return f"{get_shared_folder(spark)}/{_generate_unique_name(purpose)}"
    return str(output_dir).rstrip("/")


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame that reads the staged copy.

    The copy survives executor loss, truncates the lineage, allows column pruning for each consumer
    and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{_staging_folder.get() or get_shared_folder(spark)}/{_generate_unique_name(purpose)}"
    logger.debug("Staging %s", path)
    return materialize(rows, path)


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write: Callable[[DataFrame, str], DataFrame],
    rows: DataFrame,
    name: str,
    *metrics: Column,
) -> tuple:
    """Return the result of ``write(rows, name)`` followed by the ``metrics`` values, observed in the same pass."""
    observation = Observation()
    aliases = [f"figure_{index}" for index in range(len(metrics))]
    written_df = write(
        rows.observe(
            observation,
            *(metric.alias(alias) for metric, alias in zip(metrics, aliases)),
        ),
        name,
    )
    values = observation.get
    return written_df, *(values[alias] for alias in aliases)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Stage into a temporary folder. On exit, delete it and restore any session settings that jobs changed.

    A DataFrame returned by a job may still read staged tables, so consume it inside the block.
    """
    with scoped_settings(spark), Folder.at(
        spark, get_shared_folder(spark)
    ).temporary_subfolder() as folder:
        reset_token = _staging_folder.set(folder)
        try:
            yield
        finally:
            _staging_folder.reset(reset_token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
