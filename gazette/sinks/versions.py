"""Versioned tables, updated by writing a new version alongside the previous ones.

Overwriting in place exposes partial data to readers and loses the old data if the job fails. Instead, the
``LATEST`` pointer file lists the folders that make up the table. It is updated only after they are fully
written, and old versions are never deleted.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.files import Folder
from gazette.workspace import materialize

logger = logging.getLogger(__name__)

POINTER_FILE = "LATEST"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder under ``path``, and commit it as the latest version if the block succeeds."""
    version = _generate_version_id()
    yield f"{path}/{version}"
    _update_pointer(Folder.at(spark, path), [version])


def latest_version(spark: SparkSession, path: str) -> str:
    """Return the path of the folder most recently committed by ``new_version``."""
    (version,) = _read_pointer(Folder.at(spark, path))
    return f"{path}/{version}"


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path``, and return a DataFrame of the stored data."""
    with new_version(df.sparkSession, path) as version_dir:
        return materialize(df, version_dir)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Atomically overwrite the table's partitions for the values of ``partition_col`` present in ``df``.

    Other partitions are neither read nor written. ``partition_col`` should have low cardinality, such as a date.
    """
    table_folder = Folder.at(df.sparkSession, path)
    version = _generate_version_id()
    df.withColumn("part", F.col(partition_col)).hint(
        "rebalance", "part"
    ).write.partitionBy("part").parquet(f"{path}/{version}")
    new_dirs = [
        name for name, info in table_folder.entries(version) if not info.is_file
    ]
    existing_dirs = (
        _read_pointer(table_folder) if table_folder.exists(POINTER_FILE) else []
    )
    dir_by_partition = {
        posixpath.basename(name): name for name in [*existing_dirs, *new_dirs]
    }
    _update_pointer(table_folder, list(dir_by_partition.values()))


def has_version(spark: SparkSession, path: str) -> bool:
    return Folder.at(spark, path).exists(POINTER_FILE)


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the latest version of the table at ``path``. An empty partitioned table requires an explicit ``schema``."""
    data_dirs = [f"{path}/{name}" for name in _read_pointer(Folder.at(spark, path))]
    return spark.read.load(data_dirs, format="parquet", schema=schema)


def _generate_version_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _read_pointer(table_folder: Folder) -> list[str]:
    return table_folder.read_text(POINTER_FILE).splitlines()


def _update_pointer(table_folder: Folder, data_dirs: list[str]) -> None:
    table_folder.write_text(POINTER_FILE, "".join(f"{name}\n" for name in data_dirs))
    logger.info("Wrote a new version of %s", table_folder.uri)
