"""Executor-side representation of parsed XML documents as flat arrays.

Each tree is flattened and immediately discarded. Paths are then evaluated with vectorized operations across
many documents, which is much cheaper than traversing the trees in Python.
"""

import xml.etree.ElementTree as ET
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa

from gazette.functions.markup import CHARACTER_INSTRUCTION
from gazette.sources.xml_pull import local_name

# Approximate bytes of XML a task flattens at a time. The resulting Python objects and rows are many times larger.
BATCH_BYTES = 2 << 20

_CHARACTER_BY_INSTRUCTION = {
    CHARACTER_INSTRUCTION % code: chr(code) for code in (*range(0x20), 0xFFFE, 0xFFFF)
}


class Forest:
    """The elements of a batch of documents, stored as parallel arrays.

    Each document is an unnamed element that wraps its root, or is empty if there is no root. Its elements follow
    in breadth-first order, so the children of any element are contiguous.
    """

    def __init__(
        self, roots: Iterable[ET.Element | None], with_attributes: bool = False
    ):
        tag_to_id = defaultdict(count().__next__)
        document_offsets = []
        tag_ids = []
        child_counts = []
        texts = []
        self._tails, self._attributes = [], []
        for root in roots:
            elements = [ET.Element("")]
            if root is not None:
                elements[0].append(root)
            for parent in filter(len, elements):
                elements += parent[:]
            if with_attributes:
                self._attributes += map(ET.Element.items, elements)
            document_offsets.append(len(tag_ids))
            tag_ids += [tag_to_id[element.tag] for element in elements]
            child_counts += map(len, elements)
            texts += [element.text or "" for element in elements]
            self._tails += [element.tail or "" for element in elements]

        self.tags = list(tag_to_id)
        self.tag_numbers = np.fromiter(tag_ids, np.int32)
        self.documents = np.fromiter(document_offsets, np.int64)
        self.sizes = np.fromiter(child_counts, np.int64)
        self.first_child = (
            np.cumsum(self.sizes + np.bincount(self.documents, minlength=len(tag_ids)))
            - self.sizes
        )
        self._texts = np.fromiter(texts, object)
        for index in np.flatnonzero(
            self.tag_numbers == tag_to_id.get(ET.ProcessingInstruction, -1)
        ):
            self._tails[index] = (
                _CHARACTER_BY_INSTRUCTION.get(f"<?{texts[index]}?>", "")
                + self._tails[index]
            )

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the direct text of each given element, including text between and after its children."""
        texts = self._texts[indices]
        parents = np.flatnonzero(self.sizes[indices])
        starts = self.first_child[indices[parents]]
        child_ranges = zip(
            starts.tolist(), (starts + self.sizes[indices[parents]]).tolist()
        )
        texts[parents] += np.fromiter(
            ("".join(self._tails[start:stop]) for start, stop in child_ranges), object
        )
        return pa.array(texts, pa.string())

    def attribute(self, indices: np.ndarray, name: str) -> pa.Array:
        """Return the value of the first attribute with this local name for each given element."""
        if not self._attributes:
            return pa.nulls(len(indices), pa.string())
        attributes = (self._attributes[index] for index in indices.tolist())
        values = [
            next((value for key, value in pairs if local_name(key) == name), None)
            for pairs in attributes
        ]
        return pa.array(values, pa.string())


class Nodes:
    """A selection of forest elements. With ``namespaces``, paths match by namespace URI as well as by local name."""

    def __init__(
        self,
        forest: Forest,
        indices: np.ndarray,
        namespaces: dict[str, str] | None = None,
    ):
        self._forest = forest
        self.indices = indices
        self._namespaces = namespaces
        self._steps = {}

    def texts(self) -> pa.Array:
        return self._forest.texts(self.indices)

    def names(self) -> pa.Array:
        names = pa.array(map(local_name, self._forest.tags), pa.string())
        return names.take(self._forest.tag_numbers[self.indices])

    def attribute(self, name: str) -> pa.Array:
        return self._forest.attribute(self.indices, name)

    @cached_property
    def children(self) -> tuple[np.ndarray, np.ndarray]:
        """The indices of all children, and the position of each child's parent within this selection."""
        child_counts = self._forest.sizes[self.indices]
        parents = np.repeat(np.arange(len(child_counts)), child_counts)
        offsets = self._forest.first_child[self.indices] - (
            np.cumsum(child_counts) - child_counts
        )
        return np.arange(len(parents)) + offsets[parents], parents

    def find(self, path: str) -> tuple["Nodes", np.ndarray]:
        """Return the matches for a path in document order, and the start offset of each node's matches."""
        matches = self
        source_positions = np.arange(len(self.indices))
        for step in path.split("/"):
            matches, parents = matches._step(step)
            source_positions = source_positions[parents]
        return matches, source_positions.searchsorted(
            np.arange(len(self.indices) + 1)
        ).astype(np.int32)

    def _step(self, step: str) -> tuple["Nodes", np.ndarray]:
        if step not in self._steps:
            children, parents = self.children
            tag_mask = np.array(
                [self._is_named(tag, step) for tag in self._forest.tags], bool
            )
            child_mask = tag_mask[self._forest.tag_numbers[children]]
            self._steps[step] = (
                Nodes(self._forest, children[child_mask], self._namespaces),
                parents[child_mask],
            )
        return self._steps[step]

    def _is_named(self, tag: object, step: str) -> bool:
        prefix, _, names = step.rpartition(":")
        name = local_name(tag)
        if names != "*" and name not in names.split("|"):
            return False
        return (
            self._namespaces is None or tag == f"{{{self._namespaces[prefix]}}}{name}"
        )
