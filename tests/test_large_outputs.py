"""Tests that large synthetic outputs are regular single files, written and read by multiple tasks."""

import csv
import json
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gazette.plans import exports, metadata
from tests.support import builders as build
from tests.support.compare import to_sorted_tuples

ENTRIES, RECORDS = 12_000, 1_100_000
NAMES = [f"n{i:05}" for i in range(ENTRIES)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write input tables in which a third of the catalog entries are issues of a single series."""
    entries = [
        build.entry("I", "s", name) if i % 3 == 0 else build.entry("D", name)
        for i, name in enumerate(NAMES)
    ]
    tables = {
        "catalog_entries": [*entries, build.entry("S", "s")],
        "datasheets": list(map(build.sheet, NAMES)),
    }
    return build.write_tables(tmp_path_factory.mktemp("large"), **tables)


@pytest.fixture(autouse=True)
def small_splits(spark_conf):
    spark_conf(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_large_datasheet_export_writes_single_document(spark, data, tmp_path):
    round_trip_df = metadata.export_datasheet_files(spark, data, tmp_path)
    baskets = ET.parse(tmp_path / "datasheets.xtf").findall(".//{*}Metadata")
    assert [
        (int(basket.get("sequence")), basket[0][0].text) for basket in baskets
    ] == list(enumerate(NAMES, 1))
    assert (
        3 * max(counts := count_rows_per_partition(round_trip_df))
        < sum(counts)
        == ENTRIES
    )


def test_large_dcat_export_writes_single_document(spark, data, tmp_path):
    exported_df = exports.export_dcat_catalog(spark, data, tmp_path)
    document = ET.parse(tmp_path / "opendata.rdf")
    for path in ("{*}Dataset", "{*}Catalog/{*}dataset"):
        uris = [uri for node in document.findall(path) for uri in node.attrib.values()]
        assert list(enumerate(uris, 1)) == to_sorted_tuples(
            exported_df, "position", "resource_uri"
        )
        assert len(uris) == ENTRIES
