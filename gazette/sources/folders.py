"""Read folders of raw documents with the schemas of the portal's tables."""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.files import Folder
from gazette.operators.conformance import ValidationResult, PinnedModel
from gazette.sources.transfers import SHEET_FILE, check_sheet_files
from gazette.sources.value_models import MODEL_FILE_PATTERN
from gazette.workspace import write_with_metrics, stage

FILES_PER_TASK = 1000
LISTING_SCHEMA = "file_path string, micros bigint, is_file boolean"
XML_FILE_PATTERN = r"(?i)\.xml\z"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files under ``path`` as ``(file_path, micros)``, where ``micros`` is the modification time.

    Unlike Spark's file sources, this includes empty files, because they must be reported as errors. The tree is listed
    breadth-first with each level's folders distributed across tasks, so no single task has to list a large subtree.
    """
    folder = Folder.at(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    if not folder.exists(""):
        raise FileNotFoundError(path)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subfolder in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            entries = [
                {
                    "file_path": name,
                    "micros": (info.mtime_ns or 0) // 1000,
                    "is_file": info.is_file,
                }
                for name, info in folder.entries(subfolder)
                if info.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    n_folders = 1
    files_by_level, n_files = [], 0
    while n_folders:
        repartitioned = folders.repartition(
            max(min(parallelism, n_folders), n_folders // FILES_PER_TASK), "file_path"
        )
        counts = F.count_if("is_file"), F.count_if(~F.col("is_file"))
        level, n_level_files, n_folders = write_with_metrics(
            stage,
            repartitioned.mapInArrow(list_entries, LISTING_SCHEMA),
            "listing",
            *counts,
        )
        files_by_level.append(level.filter("is_file").drop("is_file"))
        folders = level.filter("NOT is_file")
        n_files = n_files + n_level_files
    return reduce(DataFrame.union, files_by_level).repartition(
        max(parallelism, n_files // FILES_PER_TASK), "file_path"
    )


def _list_files_with_uris(spark: SparkSession, path: str) -> DataFrame:
    uri = F.concat(F.lit(f"{Folder.at(spark, path).uri}/"), "file_path")
    return list_files(spark, path).withColumn("file_uri", uri)


def read_sheet_folder(spark: SparkSession, path: str) -> DataFrame:
    """List the editors' ``organisation/topic/file`` tree as ``sheet_files``, with ``file_uri`` instead of the text."""
    return _list_files_with_uris(spark, path).drop("micros")


def read_model_files(
    spark: SparkSession, path: str, listing: DataFrame | None = None
) -> DataFrame:
    """Return all files under ``path``, or those in ``listing``, as ``model_files``. Only model files are opened."""
    folder = Folder.at(spark, path)
    listing = list_files(spark, path) if listing is None else listing

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            content = (
                folder.read_bytes(file["file_path"][0].as_py())
                if file["is_wanted"][0].as_py()
                else None
            )
            yield file.drop_columns("is_wanted").append_column(
                "file_text", pa.array([content], pa.binary())
            )

    files = listing.select(
        "file_path", F.col("file_path").rlike(MODEL_FILE_PATTERN).alias("is_wanted")
    )
    return files.mapInArrow(read_contents, "file_path string, file_text binary")


def validate_upload_folder(
    spark: SparkSession, path: str, model: PinnedModel
) -> ValidationResult:
    """Validate sheet files named ``<delivery_id>.xtf`` or ``.xml``, returning ``incoming_sheets`` rows and violations.

    A file that is malformed or has an invalid date produces no sheet.
    """
    delivery_id = F.regexp_extract("file_path", r"\A([0-9]+)\.[^.]+\z", 1).try_cast(
        "bigint"
    )
    files = read_sheet_folder(spark, path).filter(F.isnotnull(delivery_id))
    sheets, violations = (
        df.withColumn("delivery_id", delivery_id)
        for df in check_sheet_files(files, model)
    )
    usable_sheets = sheets.filter(~F.col("has_false_date")).select(
        *schemas.column_names(schemas.TABLE_SCHEMAS["incoming_sheets"])
    )
    return ValidationResult(stage(usable_sheets, "uploaded-sheets"), violations)


def read_vote_folder(spark: SparkSession, path: str) -> DataFrame:
    """List XML files as ``vote_files`` rows.

    The file id is a hash of the path, and the sender id is the numeric top-level folder name, or 0 if there is none.
    The modification time is used as ``received_at``. Each row has a ``file_uri`` instead of the text.
    Files are streamed from that URI, so they can be of any size.
    """
    return _list_files_with_metadata(spark, path, XML_FILE_PATTERN, "sender_id")


def read_catalog_folder(spark: SparkSession, path: str) -> DataFrame:
    """List transfer files as ``catalog_files``, with ids, timestamps and ``file_uri`` as in ``read_vote_folder``."""
    return _list_files_with_metadata(spark, path, SHEET_FILE, "portal_id").drop(
        "file_name"
    )


def _list_files_with_metadata(
    spark: SparkSession, path: str, file_pattern: str, owner_column: str
) -> DataFrame:
    owner_id = F.regexp_extract("file_path", r"\A([0-9]+)/", 1).try_cast("bigint")
    files = _list_files_with_uris(spark, path).filter(
        F.col("file_path").rlike(file_pattern)
    )
    return files.select(
        F.shiftrightunsigned(F.xxhash64("file_path"), 1).alias("file_id"),
        F.zeroifnull(owner_id).alias(owner_column),
        F.col("file_path").alias("file_name"),
        F.timestamp_micros("micros").alias("received_at"),
        "file_uri",
    )
