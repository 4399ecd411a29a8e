"""Flatten XML documents to one row per element, so validation also covers elements outside the schema."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gazette.sources.xml import First, extract_piece_fields
from gazette.sources.xml_documents import Documents, map_documents
from gazette.sources.xml_forest import Forest, Nodes
from gazette.sources.xml_pull import PlaceholderTag, local_name

ELEMENT_SCHEMA = """identifier string, path string, depth bigint, namespace string, occurrence bigint, text string,
    children array<string>"""

# Longer paths are truncated with an ellipsis to avoid quadratic output size for deeply nested documents.
MAX_PATH_LENGTH = 1_000


def read_element_rows(documents: Documents, root: First | None = None) -> DataFrame:
    """Explode each document into one row per element.

    ``path`` holds the local names starting at the root, which has ``depth`` 1. ``occurrence`` numbers siblings
    with the same name, and ``identifier`` comes from the element itself or its nearest ancestor that has one.
    The last row of a malformed document has an empty path.

    If ``root`` is given, fields are extracted in the same pass: on the first row of each piece, ``gathered``
    holds what ``read_in_pieces`` would return.
    """
    options, schema = documents.reading, StructType(
        [*documents.other_fields, *StructType.fromDDL(ELEMENT_SCHEMA)]
    )
    if root:
        options = options._replace(kept_paths=[root.path])
        schema.add(
            "gathered", from_arrow_schema(extract_piece_fields(None, root).schema)
        )

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parsed in options.parse(batches):
            piece_indices, *columns = _build_element_batch(
                parsed.forest, parsed.places
            ).columns
            if root:
                first_row_pieces = pa.array(
                    piece_indices.to_numpy(),
                    mask=np.diff(piece_indices, prepend=-1) == 0,
                )
                columns.append(
                    extract_piece_fields(parsed, root)
                    .to_struct_array()
                    .take(first_row_pieces)
                )
            yield pa.record_batch(
                [column.take(piece_indices) for column in parsed.others] + columns,
                schema.names,
            )

    return map_documents(documents.rows, read_batches, schema)


def _compute_paths(forest: Forest) -> tuple[pa.Array, np.ndarray]:
    """Return each element's path and depth, building each distinct path string only once."""
    paths = [""]
    path_ids = np.zeros(len(forest.sizes), np.int64)
    depths = np.zeros(len(forest.sizes), np.int64)
    level = forest.documents
    while len(level):
        children, parents = Nodes(forest, level).children
        codes, steps = pd.factorize(
            path_ids[level[parents]] * len(forest.tags) + forest.tag_numbers[children]
        )
        path_ids[children], depths[children] = len(paths) + codes, depths[level[0]] + 1
        for parent_path_id, tag_id in zip(*np.divmod(steps, len(forest.tags))):
            path = f"{paths[parent_path_id]}/{local_name(forest.tags[tag_id])}".removeprefix(
                "/"
            )
            paths.append(
                path if len(path) <= MAX_PATH_LENGTH else f"{path[:MAX_PATH_LENGTH]}…"
            )
        level = children
    return pa.array(paths).take(path_ids), depths


def _build_element_batch(
    forest: Forest, piece_metadata: pa.RecordBatch
) -> pa.RecordBatch:
    index = np.arange(len(forest.sizes))
    nodes = Nodes(forest, index)
    names, texts = nodes.names(), nodes.texts()
    children, child_parents = nodes.children
    parents = index.copy()
    parents[children] = child_parents

    identifier_indices = np.flatnonzero(pc.equal(names, "identifier"))
    own_identifier = np.full(len(index), -1)
    own_identifier[parents[identifier_indices]] = identifier_indices
    ancestors = np.where(own_identifier >= 0, index, parents)
    while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
        ancestors = next_ancestors
    nearest_identifier = own_identifier[ancestors]
    identifiers = texts.take(pa.array(nearest_identifier, mask=nearest_identifier < 0))

    paths, depths = _compute_paths(forest)
    namespaces = [
        tag.rpartition("}")[0].removeprefix("{") if isinstance(tag, str) else ""
        for tag in forest.tags
    ]
    siblings = pd.Series(index).groupby(
        parents * len(forest.tags) + forest.tag_numbers, sort=False
    )
    piece_indices = forest.documents.searchsorted(index, side="right") - 1
    relative_depths = (
        depths - piece_metadata["borrowed_levels"].to_numpy()[piece_indices]
    )
    first_occurrences = np.where(
        relative_depths == 1, piece_metadata["occurrence"].to_numpy()[piece_indices], 1
    )
    child_names = pa.array(
        [
            tag.name if isinstance(tag, PlaceholderTag) else local_name(tag)
            for tag in forest.tags
        ]
    )
    child_names = child_names.take(forest.tag_numbers[children])
    elements = pa.record_batch(
        {
            "piece": piece_indices,
            "identifier": pc.coalesce(
                identifiers, piece_metadata["identifier"].take(piece_indices)
            ),
            "path": paths,
            "depth": depths,
            "namespace": pa.array(namespaces).take(forest.tag_numbers),
            "occurrence": siblings.cumcount().to_numpy() + first_occurrences,
            "text": texts,
            "children": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(forest.sizes)), child_names
            ),
        }
    )
    is_empty_document = (parents == index) & (forest.sizes == 0)
    return elements.filter(
        pc.or_(pc.and_(pc.not_equal(names, ""), relative_depths > 0), is_empty_document)
    )
