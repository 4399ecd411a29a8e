"""Parse an XML document incrementally, yielding each record as soon as it is complete.

XML is not splittable, so each document is parsed by a single task. To avoid holding the whole document in memory,
elements matching the record paths are detached from the tree after each chunk and wrapped in copies of their ancestor
tags to form small standalone documents. Memory use is bounded by one chunk plus one record, regardless of file size.

The same bound must hold for wrapper elements and for files whose layout matches no record path. After the first
chunk, these unmatched elements are therefore emitted too, unless they are on a path the reader retains. An unmatched
element within a single chunk is emitted whole, including any records. One that spans chunks emits its children first.
"""

import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

# Bytes parsed between record extractions. Documents up to this size are not split.
CHUNK_BYTES = 256 << 10

# Elements at this depth are emitted whole, which limits the number of ancestor tags copied into a piece.
MAX_UNMATCHED_DEPTH = 16

# A DOCTYPE can only precede the root, so documents that start with the root can skip the slow DOCTYPE check.
_IMMEDIATE_ROOT_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?(?:<\?xml[^>]*\?>)?\s*<[A-Za-z_]"
)


class PlaceholderTag(NamedTuple):
    """Tag of an empty placeholder for detached elements, inserted once per name and wherever one has tail text."""

    name: str


class Piece(NamedTuple):
    """A record or unmatched element wrapped in its ancestor tags, or the document remainder (piece 0, emitted last).

    Pieces are numbered in start-tag order, and ``owner_no`` is the number of the enclosing record.
    ``occurrence`` is the position among same-named siblings, and ``identifier`` is the last one read in an ancestor.
    If the document is malformed, the ``root`` of its last piece is None.
    """

    root: ET.Element | None
    piece_no: int = 0
    owner_no: int = 0
    borrowed_levels: int = 0
    occurrence: int = 1
    identifier: str | None = None


def local_name(tag: object) -> str:
    """Return the tag name without its namespace, or '' for processing instructions and placeholders."""
    return tag.rpartition("}")[2] if isinstance(tag, str) else ""


def pull(
    chunks: Iterable[bytes],
    record_paths: Sequence[str],
    encoding: str | None = None,
    refuse_doctype: bool = False,
    kept_paths: Sequence[str] = (),
) -> Iterator[Piece]:
    """Yield the pieces of one document. Paths match local names and may be nested. No external resources are fetched.

    Elements along ``kept_paths`` are never emitted as unmatched. Without ``record_paths``, the document is not split.
    """
    chunks = iter(chunks)
    first_chunk = next(chunks, b"")
    check_doctype = refuse_doctype and not _IMMEDIATE_ROOT_PATTERN.match(first_chunk)
    builder = (_NoDoctypeBuilder if check_doctype else ET.TreeBuilder)(insert_pis=True)
    parser = ET.XMLParser(target=builder, encoding=encoding)
    numbers = count(1)
    n_chunks = 0
    document = _Branch(
        [builder.start("", {})],
        _PathMatchState(_steps(record_paths), _steps(kept_paths)),
        0,
        0,
        None,
    )
    try:
        for n_chunks, chunk in enumerate(chain([first_chunk], chunks), 1):
            if record_paths:
                yield from document.take_pieces(
                    numbers, is_closed=False, is_late=n_chunks > 2
                )
            parser.feed(chunk)
        parser.close()
    except (ET.ParseError, ValueError, LookupError):
        yield Piece(None)
        return
    if record_paths and n_chunks > 1:
        yield from document.take_pieces(numbers, is_closed=True, is_late=True)
    yield Piece(next(child for child in document.element if local_name(child.tag)))


class _NoDoctypeBuilder(ET.TreeBuilder):
    def doctype(self, name: str, public_id: str, system_id: str) -> None:
        raise ET.ParseError("DOCTYPE is not allowed")


class _PathMatchState(NamedTuple):
    """The remaining steps of the record paths and kept paths that pass through an element."""

    to_records: list[list[str]]
    to_kept: list[list[str]]


def _steps(paths: Sequence[str]) -> list[list[str]]:
    return [[step.rpartition(":")[2] for step in path.split("/")] for path in paths]


def _advance_paths(name: str, paths: list[list[str]]) -> list[list[str]]:
    return [
        path[1:]
        for path in paths
        if name and path and (path[0] == "*" or name in path[0].split("|"))
    ]


class _Branch:
    """Traversal state for an element whose children may need to be detached.

    The parser builds the tree without Python callbacks, so a child is known to be closed once it has a next sibling.
    """

    def __init__(
        self,
        line: list[ET.Element],
        paths: _PathMatchState,
        piece_no: int,
        owner_no: int,
        identifier: str | None,
    ):
        self.element = line[-1]
        self.piece_no = piece_no
        self.owner_no = owner_no
        self.identifier = identifier
        is_unmatched = piece_no not in (0, owner_no)
        self._line = line
        self._ways = paths
        self._is_walked = any(paths.to_records) and not is_unmatched
        self._place = 0
        self._child = None
        self._seen = defaultdict(int)
        self._taken = set()

    def take_pieces(
        self, numbers: Iterator[int], is_closed: bool, is_late: bool
    ) -> Iterator[Piece]:
        """Yield pieces closed since the last call. ``is_late`` means new elements started after the first chunk."""
        if not is_closed and len(self._line) <= MAX_UNMATCHED_DEPTH:
            self._is_walked = any(self._ways.to_records) or not self.owner_no
        while self._is_walked and self._place < len(self.element):
            self._child = self._child or self._enter(
                self.element[self._place], numbers, is_late
            )
            child_is_closed = is_closed or self._place + 1 < len(self.element)
            yield from self._child.take_pieces(numbers, child_is_closed, is_late)
            if not child_is_closed:
                return
            child, self._child = self._child, None
            self._seen[child.element.tag] += 1
            if local_name(child.element.tag) == "identifier":
                self.identifier = child.element.text
            if child.piece_no:
                yield self._take(child)
            else:
                self._place += 1

    def _enter(
        self, element: ET.Element, numbers: Iterator[int], is_late: bool
    ) -> "_Branch":
        name = local_name(element.tag)
        lineage = [*self._line, element]
        if [] in (record_paths := _advance_paths(name, self._ways.to_records)):
            record_no = next(numbers)
            return _Branch(
                lineage,
                _PathMatchState(record_paths, []),
                record_no,
                record_no,
                self.identifier,
            )
        paths = _PathMatchState(record_paths, _advance_paths(name, self._ways.to_kept))
        is_root = len(self._line) == 1
        is_field = self.owner_no and not record_paths
        is_unmatched = is_late and name and not (is_root or is_field or paths.to_kept)
        return _Branch(
            lineage,
            paths,
            next(numbers) if is_unmatched else 0,
            self.owner_no,
            self.identifier,
        )

    def _take(self, child: "_Branch") -> Piece:
        root = child.element
        tag = child.element.tag
        ancestors = self._line[1:]
        tail_text = root.tail if root.tail and not root.tail.isspace() else None
        del self.element[self._place]
        if tail_text or tag not in self._taken:
            self._taken.add(tag)
            self.element.insert(
                self._place, ET.Element(PlaceholderTag(local_name(tag)))
            )
            self.element[self._place].tail = tail_text
            self._place += 1
        for ancestor in reversed(ancestors):
            inner = root
            root = ET.Element(ancestor.tag, ancestor.attrib)
            root.append(inner)
        return Piece(
            root,
            child.piece_no,
            self.owner_no,
            len(ancestors),
            self._seen[tag],
            child.identifier,
        )
