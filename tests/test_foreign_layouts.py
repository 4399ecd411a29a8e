"""Tests for synthetic XML with most content outside the expected record paths. Some inputs are intentionally malformed."""

import tracemalloc
import xml.etree.ElementTree as ET
from collections import Counter
from collections.abc import Iterator
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from gazette.sources import xml, xml_pull
from gazette.sources.xml import Count, Each, First, Value
from gazette.sources.xml_documents import ReadOptions
from gazette.sources.xml_elements import _build_element_batch
from tests.support.compare import read_table

CATALOG_PATH = "transfer/datasection/Publication/Catalog"


def wrapped(path: str, content: str) -> str:
    for tag in reversed(path.split("/")):
        content = f"<{tag}>{content}</{tag}>"
    return content


def xml_content_strategy() -> st.SearchStrategy[str]:
    """Generate well-formed XML fragments mixing text, processing instructions and elements from a small tag set."""

    def extend(children: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
        return st.lists(
            children
            | st.builds(wrapped, st.sampled_from(["a", "b", "c", "a/b"]), children)
        ).map("".join)

    return st.recursive(
        st.sampled_from(["", "x", "y", "<?note?>"]), extend, max_leaves=30
    )


def iter_expected_elements(
    parent: ET.Element, path_prefix: str = ""
) -> Iterator[tuple]:
    tag_counts = Counter()
    for child in parent:
        tag_counts[child.tag] += 1
        text = (child.text or "") + "".join(
            grandchild.tail or "" for grandchild in child
        )
        yield path_prefix + child.tag, tag_counts[child.tag], text, frozenset(
            grandchild.tag for grandchild in child
        )
        yield from iter_expected_elements(child, f"{path_prefix}{child.tag}/")


@settings(max_examples=150, deadline=None)
@given(
    xml_content_strategy(),
    st.integers(1, 40),
    st.sampled_from([[], ["r/a"], ["r/c/*"]]),
)
def test_parser_emits_each_element_once_with_position_and_text(
    content, chunk_bytes, kept_paths
):
    text = wrapped("r", content)
    options = ReadOptions("text", ["r/a/b", "r/a/b/a/b"], kept_paths=kept_paths)
    with patch.object(xml_pull, "CHUNK_BYTES", chunk_bytes):
        (parsed,) = options.parse([pa.record_batch({"text": [text]})])
    rows = _build_element_batch(parsed.forest, parsed.places).to_pylist()
    actual = Counter(
        (row["path"], row["occurrence"], row["text"], frozenset(row["children"]) - {""})
        for row in rows
    )
    assert actual == Counter(
        iter_expected_elements(ET.fromstring(wrapped("document", text)))
    )


@settings(max_examples=150, deadline=None)
@given(xml_content_strategy(), st.integers(1, 40))
def test_last_fragment_preserves_non_streamed_fields(content, chunk_bytes):
    other_fields = {
        "text": Value("c", trim=False),
        "count": Count("a/c"),
        "nested": Each("b", {"texts": Each("a|c")}),
    }
    root = First("r", other_fields | {"records": Each("a/b")})
    texts = [wrapped("r", content.replace("y", " "))]

    def read_last_fragment() -> dict:
        (parsed,) = xml._configure_pull_parsing(
            root, "records", ReadOptions("text")
        ).parse([pa.record_batch({"text": texts})])
        return {
            name: values[-1].as_py()
            for name, values in xml.extract_fields(parsed.forest, root).items()
            if name in other_fields
        }

    expected = read_last_fragment()
    with patch.object(xml_pull, "CHUNK_BYTES", chunk_bytes):
        assert read_last_fragment() == expected
