"""Tests for the query plan properties that the hot paths need to scale to large datasets."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from gazette.jobs import JOBS
from gazette.operators.delivered_files import count_data_records
from gazette.operators.headers import read_headers
from gazette.operators.vote_conversion import check_circles
from gazette.plans.intake import load_delivered_files
from gazette.sources.tables import Tables

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def files(spark, sample_dir):
    return load_delivered_files(Tables(spark, sample_dir), with_models=True)


def test_cell_validation_uses_one_scan_without_python_udfs_or_hash_shuffle(files):
    plan = explain_plan(files.record_faults())
    assert plan.count("csv_records.parquet") == 1
    assert not re.search("hashpartitioning|Python|Arrow|lambdafunction", plan)


def test_cell_and_circle_validation_codegen_stays_within_jit_limit(
    spark, sample_dir, files, spark_conf
):
    spark_conf({"spark.sql.adaptive.enabled": "false"})
    for validation_df in (
        files.screen(),
        check_circles(Tables(spark, sample_dir).vote_documents()),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(validation_df, "codegen")
        )
        assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_violations_and_duplicate_fingerprints_share_one_scan_and_one_shuffle(files):
    plan = explain_plan(files.screen())
    assert (plan.count("csv_records.parquet"), plan.count("hashpartitioning")) == (1, 1)


def test_fingerprints_are_partially_aggregated_and_shuffled_without_key_text(files):
    plan = explain_plan(files.repeated_fingerprints())
    assert "partial_count" in plan
    (shuffle_input,) = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "delivery_id",
        "fingerprint",
        "count",
    ]


def test_headers_use_predicate_pushdown_and_counts_use_column_pruning(files):
    assert "EqualTo(record_no,0)" in explain_plan(read_headers(files.records))
    assert "record_text" not in explain_plan(count_data_records(files.records))


@pytest.mark.parametrize(
    "job",
    [
        "flatten_sheet_resources",
        "issue_schema_drift",
        "map_vocabularies",
        "check_vote_files",
        "check_vote_fields",
    ],
)
def test_jobs_on_nested_rows_avoid_hash_shuffle(spark, sample_dir, job):
    plan = explain_plan(JOBS[job](spark, sample_dir))
    assert "hashpartitioning" not in plan
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) <= 1


def test_file_contents_are_compared_without_being_shuffled(spark, sample_dir):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        explain_plan(JOBS["check_release_readback"](spark, sample_dir)),
    )
    assert len(shuffle_inputs) == 1
    assert "file_bytes" not in shuffle_inputs[0]
