"""Shared streaming utilities: an upsert table and a micro-batch runner."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.files import Folder
from gazette.operators.skew import join_skewed_aggregate, last_per_group
from gazette.workspace import stage, temporary_staging

logger = logging.getLogger(__name__)

# Batch ID for a table's initial load, before any streaming input arrives.
INITIAL_BATCH = -1
FOLDERS_PER_MERGE = 16
CONTENTS_FILE = "contents.json"

# Maximum number of batch keys to inline as literals in a query plan.
MAX_LISTED_KEYS = 1_000


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options. Without an ``interval``, the stream processes available input and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def filter_by_key_range(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` lies between the batch's minimum and maximum.

    If keys increase over time, Parquet statistics let the scan skip most of a large table.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def build_key_filter(
    batch_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that filters a DataFrame to rows whose given column matches one of the batch's keys.

    Small key sets are pushed down to the scan, so the rest of the table is neither shuffled nor decoded.
    """
    keys = batch_df.select(F.col(key).alias("_key")).distinct()
    if len(key_rows := keys.take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS:
        return lambda df, column: df.filter(
            F.col(column).isin([value for (value,) in key_rows])
        )
    keys = stage(keys, "batch-keys")
    return lambda df, column: df.join(keys, F.col(column) == F.col("_key"), "left_semi")


class UpsertTable:
    """A keyed, merge-on-read Parquet table to which a stream writes only each batch's changes.

    Every batch adds a folder, and readers take the latest row per key: by ``order_by``, then by batch ID. Replaying
    a batch after a restart adds identical rows, so upserts are idempotent. A manifest lists the committed
    folders, so partial writes are never read. Once a tier has enough folders, they are compacted into one
    folder of the next tier. Each row is thus rewritten only a few times, and initial rows are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ):
        self._spark = spark
        self._folder = Folder.at(spark, path)
        self._key = list(key)
        self._order = [*order_by, "_batch"]
        self._folders_per_merge = folders_per_merge

    def initialize(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table already exists."""
        if not self._folder.exists(CONTENTS_FILE):
            self.upsert(df, INITIAL_BATCH)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, which must have at most one row per key, and return its rows as stored."""
        updates = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        schema, tier = updates.schema.toNullable().toDDL(), 0
        new_folder = self._store(
            updates, "initial" if batch_id == INITIAL_BATCH else f"tier0-{batch_id}"
        )
        folders = (
            [*self._contents()["folders"], new_folder]
            if self._folder.exists(CONTENTS_FILE)
            else [new_folder]
        )
        while (
            len(
                tier_folders := [
                    name for name in folders if name.startswith(f"tier{tier}-")
                ]
            )
            >= self._folders_per_merge
        ):
            tier += 1
            compacted = self._store(
                self._latest(self._load(schema, tier_folders)).sort(*self._key),
                f"tier{tier}-{batch_id}",
            )
            folders = [
                *(name for name in folders if name not in tier_folders),
                compacted,
            ]
        self._folder.write_text(
            CONTENTS_FILE, json.dumps({"schema": schema, "folders": folders})
        )
        return self._load(schema, [new_folder]).drop("_batch")

    def upsert_and_read(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return all current rows that match an upserted row on the first key column."""
        is_new = not self._folder.exists(CONTENTS_FILE)
        updates = self.upsert(df, batch_id)
        key = self._key[0]
        if is_new:
            return updates
        in_range = filter_by_key_range(self._load(**self._contents()), updates, key)
        matched = stage(
            join_skewed_aggregate(
                in_range, updates.select(key).distinct(), [key], "left_semi"
            ),
            "related",
        )
        return self._latest(matched).drop("_batch")

    def read(self) -> DataFrame:
        manifest = self._contents()
        df = self._load(**manifest)
        return (self._latest(df) if len(manifest["folders"]) > 1 else df).drop("_batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_group(df, self._key, self._order).select(*df.columns)

    def _contents(self) -> dict:
        return json.loads(self._folder.read_text(CONTENTS_FILE))

    def _store(self, df: DataFrame, prefix: str) -> str:
        folder = f"{prefix}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self._folder.uri}/{folder}")
        return folder

    def _load(self, schema: str, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder.uri}/{folder}" for folder in folders)
        )


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    options: StreamOptions,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``df``, resuming from the checkpoint in ``output_dir``.

    There is no watermark, because late data must never be dropped. An interrupted batch is replayed
    with the same ID and content. Staged data is cleaned up after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging(batch_df.sparkSession):
            process_batch(batch_df, batch_id)
        logger.info("Applied batch %d to %s", batch_id, output_dir)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
