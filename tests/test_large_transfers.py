"""Tests for pull parsing synthetic external transfers record by record. Some inputs are intentionally malformed."""

import tracemalloc

import pyarrow as pa
import pytest
from gazette.plans import imports
from gazette.sources import xml_documents, xml_forest, xml_pull
from gazette.sources.xml import Each, First, Value, read_documents
from tests.support import outside_files
from tests.support.compare import to_rows


def make_large_catalog(entry_count: int, padding: str = "") -> str:
    """Build catalog XML in which a third of the entries are issues of one series, placed before its identifier."""
    fields = f"<identifier>e%d</identifier><title>Zürich</title><keywords>{padding}</keywords>"
    datasets = "".join(
        f"<datasets><Dataset>{fields % i}</Dataset></datasets>\n"
        for i in range(entry_count)
        if i % 3
    )
    issue_template = f"<issues><DatasetIssue>{fields}<issueLabel>%d</issueLabel></DatasetIssue></issues>"
    issues = "".join(issue_template % (i, i) for i in range(0, entry_count, 3))
    series = f"<DatasetSeries>{issues}<identifier>s</identifier><title>Series</title></DatasetSeries>"
    return outside_files.catalog(f"{datasets}<datasetSeries>{series}</datasetSeries>")


def test_pull_parsing_reassembles_lists_and_returns_null_for_malformed_xml(
    spark, monkeypatch
):
    monkeypatch.setattr(xml_pull, "CHUNK_BYTES", 16)
    monkeypatch.setattr(xml_forest, "BATCH_BYTES", 100)
    values = [str(i) for i in range(60)]
    long_xml = (
        "<r>" + "".join(f"<v>{value}</v>" for value in values) + "<last>z</last></r>"
    )
    files_df = spark.createDataFrame(
        [
            (text,)
            for text in (long_xml, long_xml[:-2], "<r><v>a</v></r>", None, long_xml)
        ],
        "text string",
    )
    parsed_df = read_documents(
        files_df.coalesce(1),
        "text",
        First("r", {"all": Each("v"), "z": Value("last")}),
        pulled="all",
    )
    expected = [(values, "z"), (None, None), (["a"], None), (None, None), (values, "z")]
    assert [(row["all"], row["z"]) for row in to_rows(parsed_df)] == expected


def test_import_parses_each_file_once(spark, awkward_dir, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_pull = xml_documents.pull
    monkeypatch.setattr(
        xml_documents, "pull", lambda *args: parse_count.add(1) or original_pull(*args)
    )
    assert imports.import_catalog_files(spark, awkward_dir).collect()
    assert parse_count.value == len(outside_files.catalog_files())
