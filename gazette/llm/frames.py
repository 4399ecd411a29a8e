"""DataFrame helpers for corpus operators: staging, partition sizing, and attaching results to input rows."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.files import Folder
from gazette.session import set_default_conf
from gazette.workspace import get_shared_folder, stage, materialize

# Minimum on-disk input size that justifies the overhead of a separate task.
LEAST_TASK_BYTES = 1 << 20

# Maximum uncompressed size of a lookup table to broadcast.
LOOKUP_BYTES = 16 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ShuffleCleanup:
    """Makes Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection.

    The session's original setting is restored after the last concurrent write finishes.
    """

    def __init__(self):
        self._lock = threading.Lock()
        self._writes = Counter()
        self._before = {}

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._before.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF, None))
            self._writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            with self._lock:
                self._writes -= Counter([spark])
                if spark not in self._writes:
                    self._restore(spark)

    def _restore(self, spark: SparkSession) -> None:
        if (original_value := self._before.pop(spark)) is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


_shuffle_cleanup = _ShuffleCleanup()


class ScratchSpace:
    """Intermediate tables in the shared folder. They truncate lineage and survive executor loss."""

    def __init__(self, folder: str):
        self._folder = folder

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` to a temporary table that is deleted when the ``scratch_space`` context exits."""
        with _shuffle_cleanup(df.sparkSession):
            return materialize(df, f"{self._folder}/{label}-{uuid.uuid4().hex}")

    @staticmethod
    def keep(df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` to a table that outlives the ``scratch_space`` context."""
        with _shuffle_cleanup(df.sparkSession):
            return stage(df, label)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Create a temporary folder for an operator's intermediate tables, and delete it on exit."""
    with Folder.at(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        yield ScratchSpace(folder)


def rebalance_partitions(df: DataFrame, key: str) -> DataFrame:
    """Coalesce small splits, or repartition a scan with too few splits for the cores. Large scans are unchanged.

    Also sets a small Arrow batch size, unless the session already configures one. With Spark's default,
    a batch of full texts uses far more memory in both the JVM and Python than processing it does.
    """
    set_default_conf(df.sparkSession, _BATCH_BYTES_CONF, "2m")
    input_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    max_partitions = max(1, input_bytes // LEAST_TASK_BYTES)
    target_partitions = min(
        max_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    if max_partitions > 16 * target_partitions:
        return df
    return (
        df.repartition(target_partitions, key)
        if len(df.inputFiles()) * 2 <= target_partitions
        else df.coalesce(max_partitions)
    )


def estimate_num_tasks(df: DataFrame, n_groups: int, groups_per_task: int) -> int:
    """Estimate the task count for ``n_groups`` groups of bounded size, regardless of the session's partition count."""
    return max(
        1,
        min(n_groups, 2 * df.sparkSession.sparkContext.defaultParallelism),
        n_groups // groups_per_task,
    )


def text_digest(column: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def unique_column_name(df: DataFrame) -> str:
    """Return a column name not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in range(len(existing_names) + 1)
        if (name := f"_added_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns with the same names and preserving the rest."""
    struct_name = unique_column_name(df)
    df = df.withColumn(struct_name, result)
    return df.withColumns(
        {
            field: F.col(struct_name)[field]
            for field in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)


def stash_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects the other columns from being overwritten.

    The struct holds only a placeholder for the text, so each text is shuffled once.
    """
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def restore_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns saved by ``stash_columns``, with the current text and ``overrides`` for existing columns."""
    row = F.col("row").withField("text", F.col("text"))
    for field in df.schema["row"].dataType:
        if field.name in overrides:
            row = row.withField(field.name, overrides[field.name].cast(field.dataType))
    return df.select(row.alias("row")).select("row.*")


def merge_spans(ranges: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``start, stop`` ranges into a ``spans`` array for each ``key``."""
    bounds = ranges.groupBy(key).agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "stop"))
    )
    starts = F.filter(
        "start",
        lambda start, index: F.coalesce(start > F.get("stop", index - 1), F.lit(True)),
    )
    stops = F.filter(
        "stop",
        lambda stop, index: F.coalesce(stop < F.get("start", index + 1), F.lit(True)),
    )
    return bounds.select(
        key, F.arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans")
    )


def left_join_as_struct(
    df: DataFrame, table: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``table`` on ``keys``, adding the matching row as a struct column that is null if unmatched.

    Returns the joined DataFrame and the struct's unique column name. ``table`` is scanned first to measure its
    size, so it should be staged. Up to ``LOOKUP_BYTES`` it is broadcast, which avoids shuffling ``df``.
    """
    struct_name = unique_column_name(df)
    if (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= LOOKUP_BYTES:
        table = F.broadcast(table)
    join_conditions = [
        value == F.col(struct_name)[column] for column, value in keys.items()
    ]
    return (
        df.join(
            table.select(F.struct("*").alias(struct_name)), join_conditions, "left"
        ),
        struct_name,
    )
