"""Parse XML into nested columns, leaving all interpretation and validation of the content to Spark.

Spark's XML reader ignores namespace URIs, keeps only the last of repeated elements and tolerates
malformed documents, all of which hides errors that must be reported. Instead, tasks parse the documents
themselves and extract the fields defined by a ``Layout``.

Path steps are separated by ``/``. A step may list alternatives with ``|``, and ``*`` matches any name.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gazette.functions.text import WHITE_SPACE
from gazette.sources.xml_documents import (
    Documents,
    ParsedBatch,
    ReadOptions,
    map_documents,
)
from gazette.sources.xml_forest import Forest, Nodes


class Field(Protocol):
    """A value to extract from every element matched by a path."""

    def read(self, nodes: Nodes) -> pa.Array:
        """Return one value per node."""


Layout = dict[str, Field]


@dataclass(frozen=True)
class Each:
    """All matches of a path in document order, as untrimmed text or as structs of ``fields``."""

    path: str
    fields: Layout | None = None

    def read(self, nodes: Nodes) -> pa.Array:
        matches, offsets = nodes.find(self.path)
        if self.fields is None:
            return pa.ListArray.from_arrays(offsets, matches.texts())
        columns = [field.read(matches) for field in self.fields.values()]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(self.fields))
        )


@dataclass(frozen=True)
class First:
    """The first match that ``Each`` would return, or null if there is none."""

    path: str
    fields: Layout | None = None

    def read(self, nodes: Nodes) -> pa.Array:
        matches = Each(self.path, self.fields).read(nodes)
        offsets = matches.offsets.to_numpy()
        return matches.values.take(
            pa.array(offsets[:-1], mask=offsets[:-1] == offsets[1:])
        )


@dataclass(frozen=True)
class Value:
    """The text of the first match, trimmed by default; null if it is missing or empty."""

    path: str
    trim: bool = True

    def read(self, nodes: Nodes) -> pa.Array:
        texts = pc.ascii_trim(
            First(self.path).read(nodes), WHITE_SPACE if self.trim else ""
        )
        return pc.if_else(
            pc.binary_length(texts).cast(pa.bool_()),
            texts,
            pa.nulls(len(texts), texts.type),
        )


@dataclass(frozen=True)
class Count:
    """The number of matches."""

    path: str

    def read(self, nodes: Nodes) -> pa.Array:
        return pa.array(np.diff(nodes.find(self.path)[1]))


@dataclass(frozen=True)
class Attribute:
    """The element's attribute with this local name, or null. Requires ``with_attributes``."""

    name: str

    def read(self, nodes: Nodes) -> pa.Array:
        return nodes.attribute(self.name)


@dataclass(frozen=True)
class Name:
    """The element's local name."""

    def read(self, nodes: Nodes) -> pa.Array:
        return nodes.names()


def _configure_pull_parsing(
    root: First, pulled: str | None, options: ReadOptions
) -> ReadOptions:
    """Set options to pull-parse the ``pulled`` field and keep what other fields need in each document's last piece."""
    record_paths = [f"{root.path}/{root.fields[pulled].path}"] if pulled else []
    return options._replace(
        record_paths=record_paths, kept_paths=_get_field_paths(root)
    )


def _get_field_paths(field: Field) -> list[str]:
    match field:
        case Each(path, dict(fields)) | First(path, dict(fields)):
            return [
                path,
                *(
                    f"{path}/{subpath}"
                    for subfield in fields.values()
                    for subpath in _get_field_paths(subfield)
                ),
            ]
        case Each(path) | First(path) | Value(path):
            # Keep child elements, because in mixed content the text continues after each child.
            return [f"{path}/*"]
        case Count(path):
            return [path]
    return []


def extract_fields(
    forest: Forest, root: First, namespaces: dict[str, str] | None = None
) -> dict[str, pa.Array]:
    """Extract ``well_formed``, ``has_root`` and the ``root`` fields for each document in a forest. Runs in a task."""
    root_structs = root.read(Nodes(forest, forest.documents, namespaces))
    flags = {
        "well_formed": pa.array(forest.sizes[forest.documents] > 0),
        "has_root": root_structs.is_valid(),
    }
    return flags | dict(zip(root.fields, root_structs.flatten()))


def extract_piece_fields(parsed: ParsedBatch | None, root: First) -> pa.RecordBatch:
    """Like ``extract_fields``, plus ``piece_no`` and ``owner_no``. Pass None to get an empty batch with the schema."""
    id_columns = {
        name: parsed.places[name] if parsed else pa.array([], pa.int64())
        for name in ("piece_no", "owner_no")
    }
    return pa.record_batch(
        id_columns | extract_fields(parsed.forest if parsed else Forest([]), root)
    )


def read_in_pieces(documents: Documents, root: First) -> DataFrame:
    """Return one row per ``Piece`` with the ``extract_piece_fields`` columns. Row size does not grow with file size."""
    options = documents.reading._replace(kept_paths=[root.path])
    schema = StructType(
        [
            *documents.other_fields,
            *from_arrow_schema(extract_piece_fields(None, root).schema),
        ]
    )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parsed in options.parse(batches):
            yield pa.record_batch(
                parsed.others + extract_piece_fields(parsed, root).columns, schema.names
            )

    return map_documents(documents.rows, parse_batches, schema)


def read_documents(
    files: DataFrame,
    content_column: str,
    root: First,
    *,
    pulled: str | None = None,
    namespaces: dict[str, str] | None = None,
    allow_doctype: bool = True,
    with_attributes: bool = False,
) -> DataFrame:
    """Replace the XML text or bytes in ``content_column`` with ``well_formed``, ``has_root`` and the ``root`` fields.

    The path of ``root`` starts at the document's root element, and all fields are null if it does not
    match. With ``namespaces``, steps match by namespace URI and local name, and unprefixed steps use
    the '' entry. Otherwise they match by local name only.

    ``pulled`` names an ``Each`` field whose elements no other field reads. These elements are extracted and
    freed during parsing, so only their values accumulate in memory, never the full tree.
    """
    options = _configure_pull_parsing(
        root,
        pulled,
        ReadOptions(
            content_column, allow_doctype=allow_doctype, with_attributes=with_attributes
        ),
    )
    extracted_schema = from_arrow_schema(
        pa.record_batch(extract_fields(Forest([]), root, namespaces)).schema
    )
    schema = StructType([*files.drop(content_column).schema, *extracted_schema])

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for parsed in options.parse(batches):
            rows = pa.record_batch(
                [
                    *parsed.others,
                    *extract_fields(parsed.forest, root, namespaces).values(),
                ],
                schema.names,
            )
            is_last = parsed.places["piece_no"].to_numpy() == 0
            if buffered or not is_last.all():
                rows, buffered = _merge_pieces(rows, pulled, is_last, buffered)
            yield rows

    return map_documents(files, parse_batches, schema)


def stream_documents(
    files: DataFrame,
    uri_column: str,
    root: First,
    pulled: str,
    *,
    namespaces: dict[str, str] | None = None,
    allow_doctype: bool = True,
) -> DataFrame:
    """Like ``read_documents``, but stream files from ``uri_column``. Large files produce one row per pulled element.

    ``<pulled>_before`` is the number of pulled elements in the document's preceding rows. Only the ``is_last`` row
    has the other fields and indicates whether the entire document was well-formed.
    """
    options = _configure_pull_parsing(
        root, pulled, ReadOptions(uri_column, by_uri=True, allow_doctype=allow_doctype)
    )
    extracted_schema = from_arrow_schema(
        pa.record_batch(extract_fields(Forest([]), root, namespaces)).schema
    )
    position_schema = StructType.fromDDL(f"{pulled}_before int, is_last boolean")
    schema = StructType(
        [*files.drop(uri_column).schema, *extracted_schema, *position_schema]
    )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for parsed in options.parse(batches):
            fields = extract_fields(parsed.forest, root, namespaces)
            offsets = []
            is_last = parsed.places["piece_no"].to_numpy() == 0
            for length, is_document_end in zip(
                fields[pulled].value_lengths().fill_null(0).to_pylist(), is_last
            ):
                offsets.append(offset)
                offset = 0 if is_document_end else offset + length
            position_columns = [pa.array(offsets, pa.int32()), pa.array(is_last)]
            yield pa.record_batch(
                [*parsed.others, *fields.values(), *position_columns], schema.names
            )

    return files.mapInArrow(parse_batches, schema)


def _merge_pieces(
    pieces: pa.RecordBatch, pulled: str, is_last: np.ndarray, buffered: list[pa.Array]
) -> tuple[pa.RecordBatch, list[pa.Array]]:
    """Merge each document's ``pulled`` lists into its last piece. Entries of an incomplete document stay buffered."""
    piece_lists = pieces[pulled]
    rows = pieces.filter(is_last)
    if not len(rows):
        return rows, [*buffered, piece_lists.flatten()]
    end_offsets = (
        sum(map(len, buffered))
        + np.cumsum(piece_lists.value_lengths().fill_null(0).to_numpy())[is_last]
    )
    values = pa.concat_arrays([*buffered, piece_lists.flatten()])
    merged_lists = pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), values, mask=rows[pulled].is_null()
    )
    return rows.set_column(rows.schema.get_field_index(pulled), pulled, merged_lists), [
        values[end_offsets[-1] :]
    ]
