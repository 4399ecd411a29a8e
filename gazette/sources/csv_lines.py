"""Read the lines of raw CSV files without loading oversized lines into memory.

Spark's text reader buffers each line in full. A large file with the wrong line endings, or a binary file, is read as
one line and would fail the whole batch. Large files are therefore probed first at fixed intervals for the nearest line
endings, at a cost of two short reads per probe. Files without an oversized line go through Spark's reader. The others
are read in byte ranges between the detected line endings, skipping the oversized lines.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.files import Folder
from gazette.functions.csv_fields import BYTE_ORDER_MARK
from gazette.workspace import stage

# Replaces a skipped line. Its quoting is deliberately invalid, and it neither opens nor closes a quoted field.
OVERSIZED_LINE_PLACEHOLDER = '(a line that is "too long" to be read)'

_PROBES_PER_LIMIT = 4
_PROBES_PER_TASK = 8
_READ_BYTES = 16 << 10

_LINE_SCHEMA = (
    "delivery_id bigint, split bigint, id bigint, line binary, line_bytes bigint"
)


def read_lines(spark: SparkSession, path: str, max_line_bytes: int) -> DataFrame:
    """Read files named ``<delivery_id>.csv`` as ``(delivery_id, split, id, line, line_bytes)``.

    Splits are identified by byte offset, and ids are consecutive within a split. ``line_bytes`` includes one byte for
    the line ending. A line over ``max_line_bytes`` keeps its actual size, but its text is replaced with
    ``OVERSIZED_LINE_PLACEHOLDER``.
    """
    lines = spark.read.text(str(path), lineSep="\n", pathGlobFilter="*.csv").filter(
        F.isnotnull(_delivery_id())
    )
    files = spark.read.load(str(path), "binaryFile", pathGlobFilter="*.csv").filter(
        F.col("length") > max_line_bytes
    )
    large_files = files.select(_delivery_id().alias("delivery_id"), "length").dropna()
    if not (n_bytes := large_files.agg(F.sum("length")).first()[0]):
        return _with_line_metadata(lines)

    folder = Folder.at(spark, path)
    probe_interval = max(1, max_line_bytes // _PROBES_PER_LIMIT)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        n_bytes // (probe_interval * _PROBES_PER_TASK),
    )
    byte_ranges = stage(
        _compute_byte_ranges(large_files, folder, probe_interval, n_tasks), "stretches"
    )
    oversized_ranges = byte_ranges.filter(
        F.col("first_end") - F.col("start") > max_line_bytes
    )
    # Collect the ids because Spark only prunes files on literals. There are fewer than the files it has already listed.
    affected_ids = oversized_ranges.agg(F.collect_set("delivery_id")).first()[0]
    affected_ranges = byte_ranges.filter(
        F.col("delivery_id").isin(affected_ids)
    ).repartition(n_tasks, "delivery_id", "start")
    return _with_line_metadata(lines.filter(~_delivery_id().isin(affected_ids))).union(
        _read_byte_ranges(affected_ranges, folder, max_line_bytes)
    )


def _delivery_id() -> Column:
    return F.regexp_extract(
        "_metadata.file_name", r"\A(0|[1-9][0-9]*)\.csv\z", 1
    ).try_cast("bigint")


def _with_line_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        _delivery_id().alias("delivery_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
        (F.octet_length("value").cast("bigint") + 1).alias("line_bytes"),
    )


def _compute_byte_ranges(
    files: DataFrame, folder: Folder, probe_interval: int, n_tasks: int
) -> DataFrame:
    """Split files into line-aligned byte ranges from ``start`` to ``last_end``.

    The lines after ``first_end`` lie within a single probe interval.
    """

    def probe_line_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for delivery_id, offset in _rows(batches):
            with folder.open(f"{delivery_id}.csv") as file:
                line_ends = _find_first_and_last_line_ends(
                    file, offset, min(offset + probe_interval, file.size())
                )
            if line_ends:
                yield pa.record_batch(
                    {
                        "delivery_id": [delivery_id],
                        "first_end": line_ends[:1],
                        "last_end": line_ends[-1:],
                    }
                )

    offsets = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(probe_interval))
    ).alias("offset")
    probes = files.select("delivery_id", offsets).repartition(
        n_tasks, "delivery_id", "offset"
    )
    boundaries = probes.mapInArrow(
        probe_line_ends, "delivery_id bigint, first_end bigint, last_end bigint"
    )
    previous_end = F.lag("last_end", default=-1).over(
        Window.partitionBy("delivery_id").orderBy("last_end")
    )
    return boundaries.select(
        "delivery_id", (previous_end + 1).alias("start"), "first_end", "last_end"
    )


def _find_first_and_last_line_ends(
    file: pa.NativeFile, start: int, stop: int
) -> list[int]:
    """Return the offsets of the first and last line endings in a byte range. EOF ends an unterminated last line."""
    offsets = range(start, stop, _READ_BYTES)
    line_ends = []
    for scan_offsets, find in [(offsets, bytes.find), (reversed(offsets), bytes.rfind)]:
        for offset in scan_offsets:
            if (
                index := find(
                    file.read_at(min(_READ_BYTES, stop - offset), offset), b"\n"
                )
            ) >= 0:
                line_ends.append(offset + index)
                break
        if not line_ends:
            break
    return (
        [*line_ends, stop]
        if stop == file.size() and file.read_at(1, stop - 1) != b"\n"
        else line_ends
    )


def _read_byte_ranges(
    byte_ranges: DataFrame, folder: Folder, max_line_bytes: int
) -> DataFrame:
    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for delivery_id, start, first_end, last_end in _rows(batches):
            placeholder, offset = (
                (OVERSIZED_LINE_PLACEHOLDER.encode(), first_end)
                if first_end - start > max_line_bytes
                else (b"", start)
            )
            with folder.open(f"{delivery_id}.csv") as file:
                content = placeholder + file.read_at(last_end - offset, offset)
            content = (
                content if start else content.removeprefix(BYTE_ORDER_MARK.encode())
            )
            lines = pc.split_pattern(pa.array([content]), b"\n").flatten()
            sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
            sizes[0] = first_end - start + 1
            split_columns = {
                "delivery_id": pa.repeat(delivery_id, len(lines)),
                "split": pa.repeat(start, len(lines)),
            }
            yield pa.record_batch(
                split_columns
                | {"id": np.arange(len(lines)), "line": lines, "line_bytes": sizes}
            )

    return byte_ranges.mapInArrow(read_ranges, _LINE_SCHEMA).withColumn(
        "line", F.col("line").cast("string")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())
