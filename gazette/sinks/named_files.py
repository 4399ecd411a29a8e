"""Write many files with custom names in parallel.

Spark's built-in writers generate their own file names and require one schema for all files. This module
shuffles and sorts rows by target file, and each task streams its files to the shared file system. A file
too large for one task is written as fragments by multiple tasks and concatenated afterwards.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazette.files import Folder
from gazette.workspace import get_shared_folder

# Callback that writes one file or fragment from a group's key and sorted rows, and optionally returns a report.
GroupWriter = Callable[[dict, Iterator[pa.RecordBatch]], dict | None]


class Fragments:
    """Storage for numbered file fragments. A retried task overwrites the fragments from its previous attempt."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def create(
        self, file_name: str, fragment_no: int
    ) -> AbstractContextManager[BinaryIO]:
        return self.folder.create(f"{self._subfolder(file_name)}/{fragment_no:020}")

    def names(self, file_name: str) -> list[str]:
        """List a file's fragments, ordered by fragment number."""
        subfolder = self._subfolder(file_name)
        return (
            [name for name, _ in self.folder.entries(subfolder)]
            if self.folder.exists(subfolder)
            else []
        )

    def copy(self, file_name: str, stream: BinaryIO) -> None:
        """Concatenate all fragments of a file into ``stream``."""
        for fragment_name in self.names(file_name):
            for block in self.folder.blocks(fragment_name):
                stream.write(block)

    @staticmethod
    def _subfolder(file_name: str) -> str:
        return hashlib.sha256(file_name.encode()).hexdigest()


@contextmanager
def fragment_space(spark: SparkSession) -> Iterator[Fragments]:
    """Yield temporary fragment storage in the shared folder, and delete it on exit."""
    with Folder.at(spark, get_shared_folder(spark)).temporary_subfolder() as uri:
        yield Fragments(Folder(uri))


def write_groups(
    sorted_df: DataFrame,
    key_columns: Sequence[str],
    writer: GroupWriter,
    report_ddl: str = "",
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Call ``writer`` on each group of consecutive rows with the same key, and return each key with its report.

    The input must be partitioned and sorted by ``key_columns``. Files are written only when the result is evaluated.
    ``preprocess`` runs on each batch before it is split into groups, so it can process many small files at once.
    """
    schema = StructType(
        [
            *sorted_df.select(*key_columns).schema,
            *(StructType.fromDDL(report_ddl) if report_ddl else []),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for name in key_columns
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield {
                    name: batch[name][start].as_py() for name in key_columns
                }, batch.slice(start, end - start)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            split_by_key(map(preprocess, batches) if preprocess else batches),
            itemgetter(0),
        )
        reports = [
            key | (writer(key, map(itemgetter(1), slices)) or {})
            for key, slices in groups
        ]
        yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    return sorted_df.mapInArrow(write_partition, schema)


def write_groups_eagerly(
    sorted_df: DataFrame, key_columns: Sequence[str], writer: GroupWriter
) -> None:
    """Execute ``write_groups`` immediately, for writers that return no report."""
    write_groups(sorted_df, key_columns, writer).write.format("noop").mode(
        "append"
    ).save()


def join_lines(lines: pa.Array) -> str:
    """Concatenate the lines, terminating each with a newline."""
    return "\n".join([*lines.to_numpy(zero_copy_only=False), ""])
