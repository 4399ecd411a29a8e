"""Tests for the XML transfer, DCAT and view script exports, using synthetic metadata."""

import xml.etree.ElementTree as ET
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gazette.plans import exports, metadata
from gazette.settings import Settings
from tests.support import builders as build
from tests.support.compare import (
    assert_same_rows,
    read_table,
    to_rows,
    to_sorted_tuples,
)
from tests.support.imports_by_hand import conforms

CUSTOM_MODEL_SETTINGS = Settings(
    build.SETTINGS
    | {
        "transferNamespace": "urn:transfer",
        "baseNamespace": "urn:base",
        "sheetNamespace": "urn:sheets?a&b",
    }
    | {"catalogNamespace": "urn:catalog", "catalogModel": "Our_Catalog"}
)


def without_nothing(value):
    """Normalize empty strings, lists and structs to missing values, since XML does not distinguish them."""
    if isinstance(value, dict):
        value = {
            name: normalized
            for name, child in value.items()
            if (normalized := without_nothing(child)) is not None
        }
    elif isinstance(value, list):
        value = list(map(without_nothing, value))
    return None if value in ("", [], {}) else value


def assert_same_content(*tables):
    assert_same_rows(*(without_nothing(to_rows(table)) for table in tables))


def read_namespaces(path) -> set[str]:
    return {element.tag[1:].partition("}")[0] for element in ET.parse(path).iter()}


def test_datasheet_export_filters_by_topic(spark, awkward_dir):
    exported_df = metadata.export_datasheet_files(
        spark, awkward_dir, topics=["t.9", "t.10", "absent"]
    )
    assert to_sorted_tuples(exported_df, "basket_no", "identifier") == [
        (1, "t.10"),
        (2, "t.9"),
    ]


def test_catalog_transfer_nests_issues_and_lists_agents(spark, tmp_path):
    entries = [
        build.entry("S", "b"),
        build.entry("I", "b", "1"),
        build.entry("D", "c"),
        build.entry("I", "a", "lone"),
    ]
    exports.exchange_catalog_xml(
        spark, build.write_tables(tmp_path / "in", catalog_entries=entries), tmp_path
    )
    catalog = ET.parse(tmp_path / "published-catalog.xtf").find(".//{*}Catalog")
    roots = [
        wrapper[0]
        for wrapper in catalog
        if wrapper.tag.endswith(("}datasets", "}datasetSeries"))
    ]
    sequence_numbers = [
        (root.get("sequence"), [i.get("sequence") for i in root.findall("{*}issues/*")])
        for root in roots
    ]
    assert sequence_numbers == [(None, ["101"]), ("103", ["102"]), ("104", [])]
    assert [name.text for name in catalog.findall("{*}agents/*/{*}name")] == [
        office["name"] for office in build.OFFICES
    ]
    assert (
        catalog.findtext("{*}publisher/*/{*}officeUri") == f"{build.BASE}/agent/stats"
    )


def test_catalog_round_trip_preserves_irregular_keys(spark, tmp_path):
    keys = [
        ("D", "a", "x"),
        ("I", "a", ""),
        ("K", "a", ""),
        ("S", "a", ""),
        ("S", "a", "x"),
    ]
    data_dir = build.write_tables(
        tmp_path,
        catalog_entries=[build.entry(*key, identifier="other") for key in keys],
    )
    actual = to_sorted_tuples(
        exports.exchange_catalog_xml(spark, data_dir),
        "sequence_no",
        "kind",
        "topic",
        "label",
    )
    assert actual == [(sequence_no, *key) for sequence_no, key in enumerate(keys, 101)]


def test_validation_flags_exactly_the_sheet_files_violating_pinned_model(
    spark, sample_dir
):
    rules = {
        row["path"]: row
        for row in read_table(sample_dir, "metadata_models")
        if row["model"] == "EX_Datasheet"
    }

    def is_valid(text: str) -> bool:
        try:
            return conforms(ET.fromstring(text), "", rules)
        except ET.ParseError:
            return False

    files = [tuple(file.values()) for file in read_table(sample_dir, "sheet_files")]
    invalid_paths = {
        (path,)
        for path, text in files
        if path.lower().endswith((".xtf", ".xml")) and not is_valid(text)
    }
    violations_df = exports.validate_transfer_files(spark, sample_dir)
    assert (
        set(
            to_sorted_tuples(violations_df.filter("origin = 'repository'"), "file_path")
        )
        == invalid_paths
    )
    export_violations = {
        rule
        for (rule,) in to_sorted_tuples(
            violations_df.filter("origin = 'export'"), "rule"
        )
    }
    assert export_violations.isdisjoint(
        {"unreadable", "unexpected_element", "repeated_element"}
    )


def test_exports_violate_pinned_models_only_for_invalid_source_rows(
    spark, sample_dir, tmp_path
):
    valid_fields = {"access_level": "open"}
    issue = build.entry(
        "I", "s", "1", is_current_issue=True, attributes=[build.attribute("a")]
    )
    data_dir = build.write_tables(
        tmp_path,
        metadata_models=read_table(sample_dir, "metadata_models"),
        datasheets=[
            build.sheet("a.b", **valid_fields),
            build.sheet("a.c", publication_status="final", **valid_fields),
        ],
        catalog_entries=[
            build.entry("D", "a.b", title=None, is_current_issue=False),
            build.entry("S", "s"),
            issue,
        ],
    )
    violations = to_sorted_tuples(
        exports.validate_transfer_files(spark, data_dir),
        "file_path",
        "identifier",
        "rule",
        "value",
    )
    assert violations == [
        ("datasheets.xtf", "a.c", "unknown_code", "final"),
        ("published-catalog.xtf", "a.b", "missing_element", None),
    ]
