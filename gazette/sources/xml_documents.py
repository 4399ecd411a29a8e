"""Locate XML documents and parse them within a task in batches of bounded size."""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from gazette.files import Folder
from gazette.session import limit_arrow_batch_size
from gazette.sources import xml_forest, xml_pull
from gazette.sources.xml_forest import Forest
from gazette.sources.xml_pull import Piece, pull

_PIECE_METADATA_SCHEMA = pa.schema(
    {
        name: pa.string() if name == "identifier" else pa.int64()
        for name in Piece._fields[1:]
    }
)


class ParsedBatch(NamedTuple):
    """A forest of parsed pieces, with the passthrough columns of their source rows and their ``Piece`` metadata."""

    forest: Forest
    others: list[pa.Array]
    places: pa.RecordBatch


class ReadOptions(NamedTuple):
    """XML read options. The ``content`` column holds each document's text or bytes, or its URI if ``by_uri`` is set.

    Documents read by URI are streamed and never loaded into a row. Large documents are split at ``record_paths``;
    other elements along ``kept_paths`` are guaranteed to be in the last piece. Null content is treated as malformed.
    """

    content: str
    record_paths: Sequence[str] = ()
    by_uri: bool = False
    allow_doctype: bool = True
    with_attributes: bool = False
    kept_paths: Sequence[str] = ()

    def parse(self, batches: Iterable[pa.RecordBatch]) -> Iterator[ParsedBatch]:
        """Yield the pieces of all documents in order, about ``BATCH_BYTES`` of XML at a time. Runs inside a task."""
        for batch in batches:
            for _, group in groupby(
                self._pieces(batch), lambda item: item[0] // xml_forest.BATCH_BYTES
            ):
                yield self._flattened(batch, group)

    def _flattened(
        self, batch: pa.RecordBatch, group: Iterable[tuple[int, int, Piece]]
    ) -> ParsedBatch:
        row_indices, metadata = [], []

        def iter_roots():
            for _, row_index, piece in group:
                row_indices.append(row_index)
                metadata.append(piece[1:])
                yield piece.root

        forest = Forest(iter_roots(), self.with_attributes)
        passthrough_columns = [
            batch[name].take(row_indices)
            for name in batch.schema.names
            if name != self.content
        ]
        return ParsedBatch(
            forest,
            passthrough_columns,
            pa.record_batch(list(zip(*metadata)), schema=_PIECE_METADATA_SCHEMA),
        )

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int, Piece]]:
        """Yield each piece with the cumulative bytes read and the row index of its document."""
        bytes_read, contents = 0, batch[self.content]
        # String content is already decoded, so override any encoding it declares.
        encoding = (
            "utf-8"
            if contents.type in (pa.string(), pa.large_string()) and not self.by_uri
            else None
        )

        def read_chunks(content: bytes) -> Iterator[bytes]:
            nonlocal bytes_read
            with self._open(content) as stream:
                while chunk := stream.read(xml_pull.CHUNK_BYTES):
                    bytes_read += len(chunk)
                    yield chunk

        for row_index, value in enumerate(contents.cast(pa.large_binary())):
            content = value.as_py() or b""
            # The DOCTYPE check needs Python callbacks, so skip it when safe. Null bytes indicate a wide encoding.
            check_doctype = not self.allow_doctype and (
                self.by_uri or b"<!DOCTYPE" in content or b"\0" in content
            )
            for piece in pull(
                read_chunks(content),
                self.record_paths,
                encoding,
                check_doctype,
                self.kept_paths,
            ):
                yield bytes_read, row_index, piece

    def _open(self, content: bytes) -> pa.NativeFile:
        if not (self.by_uri and content):
            return pa.BufferReader(content)
        folder, name = posixpath.split(content.decode())
        return Folder(folder).open(name)


class Documents(NamedTuple):
    """A DataFrame with one XML document per row, and its read options."""

    rows: DataFrame
    reading: ReadOptions

    @property
    def other_fields(self) -> list[StructField]:
        return list(self.rows.drop(self.reading.content).schema)


def map_documents(
    df: DataFrame,
    read_batches: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with small Arrow batches, so a task holds only a few whole documents at a time."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(read_batches, schema)
