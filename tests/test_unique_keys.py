"""Tests that duplicate keys in synthetic deliveries are detected by fingerprint and confirmed by key text."""

import hashlib

import pytest
from gazette.operators import delivered_files
from gazette.plans import intake
from gazette.sources.tables import Tables
from tests.support import builders as build
from tests.support.compare import to_sorted_tuples


def measure_shuffle_bytes(df) -> int:
    """Execute the DataFrame and return the bytes written by hash-partitioned shuffles, from its plan metrics."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if (
            node.nodeName() == "Exchange"
            and "hashpartitioning" in node.outputPartitioning().toString()
        ):
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
    return total_bytes


def test_shuffles_key_text_only_for_duplicate_fingerprints(spark, spark_conf, tmp_path):
    lines = [
        f"{i};{hashlib.sha512(b'%d' % (i % 20_000)).hexdigest()}" for i in range(20_002)
    ]
    data_dir = build.write_tables(
        tmp_path,
        datasheets=[build.sheet("x.a", model="keyed")],
        value_models=[{"model": "keyed", "unique_keys": [["name"]]}],
        deliveries=[build.delivery(1, "x.a")],
        csv_records=build.records(1, "id;name", *lines),
    )
    spark_conf({"spark.sql.adaptive.enabled": "false"})
    files = intake.load_delivered_files(Tables(spark, data_dir), with_models=True)
    duplicates_df = files.repeated_keys()
    baseline_bytes = measure_shuffle_bytes(
        delivered_files._find_duplicate_keys(files._key_values())
    )
    assert (
        5
        * (
            measure_shuffle_bytes(files.repeated_fingerprints())
            + measure_shuffle_bytes(duplicates_df)
        )
        < baseline_bytes
    )
    assert 5 * measure_shuffle_bytes(files.screen()) < baseline_bytes
    assert to_sorted_tuples(duplicates_df, "first_record_no", "last_record_no") == [
        (1, 20_001),
        (2, 20_002),
    ]
