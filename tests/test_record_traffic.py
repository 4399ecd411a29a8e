"""Tests that each check shuffles only the synthetic records it needs when layouts are too large to broadcast."""

import pytest

from gazette.jobs import JOBS
from gazette.operators import skew
from tests.support import builders as build
from tests.support import outside_files
from tests.support.compare import to_sorted_tuples
from tests.support.traffic import (
    FILE_BYTES,
    LARGE_TABLE_CONF,
    make_incompressible_records,
    run_and_measure_shuffle,
)

UNIQUE_KEY_MODEL = {"model": "keyed", "unique_keys": [["id"]]}


@pytest.fixture(autouse=True)
def large_tables(spark_conf, monkeypatch):
    spark_conf(LARGE_TABLE_CONF)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)


@pytest.mark.parametrize(("n_words", "most_flagged"), [(1, 3_000), (1 << 20, 1_005)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_flagged
):
    monkeypatch.setattr(skew, "_BITMAP_WORDS", n_words)
    probe_df = spark.range(-1_500, 1_500)
    keys_df = spark.range(-1_500, 1_500, 3).selectExpr("int(id) AS id")
    flagged_ids = to_sorted_tuples(
        skew.with_bloom_filter_match(probe_df, keys_df, ["id"], "flag").filter("flag"),
        "id",
    )
    assert set(to_sorted_tuples(keys_df)) <= set(flagged_ids)
    assert len(set(flagged_ids)) == len(flagged_ids) <= most_flagged


def test_revalidation_shuffles_file_once_when_model_is_unchanged(spark, tmp_path):
    columns = [build.attribute("integer", "INTEGER"), build.attribute("text")]
    data_dir = build.write_tables(
        tmp_path,
        datasheets=[
            build.sheet("x.a", model="bare", attributes=columns),
            build.sheet("x.b", model="keyed"),
        ],
        deliveries=[build.delivery(1, "x.a"), build.delivery(2, "x.b")],
        csv_records=[
            *build.records(1, "integer;text", "1;a", "10;a", "2;b"),
            *make_incompressible_records(2),
        ],
        value_models=[{"model": "bare"}, UNIQUE_KEY_MODEL],
        model_files=[{"file_path": "a.ili", "file_text": outside_files.MODEL}],
    )
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, JOBS["revalidate_delivered_data"], data_dir
    )
    assert rows == [("D", "x.a", "", 1, "bare", 3, 1, 1, 2, False)]
    assert 0 < shuffle_bytes < 1.5 * FILE_BYTES


def test_lookup_shuffles_only_smallest_files_when_chunk_limit_is_reached(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_PORTIONS", 3)
    delivery_ids = [*range(20), 3, None]
    lookup_df = spark.createDataFrame(
        list(zip(delivery_ids, range(22))), "delivery_id long, place long"
    )
    record_no_expr = "explode(sequence(1, if(id IN (5, 15), 500, 2))) AS record_no"
    records_df = spark.range(1, 25).selectExpr("id AS delivery_id", record_no_expr)
    chunks = skew.DeliveryLookup(lookup_df, broadcast_bytes=32).portions(records_df)
    assert [chunk.size for chunk in chunks] == [32, 32, 18 * 32]
    assert sorted(
        to_sorted_tuples(chunk.table, "delivery_id") for chunk in chunks[:2]
    ) == [[(5,)], [(15,)]]
    joined_rows = [
        row for chunk in chunks for row in to_sorted_tuples(chunk.join(records_df))
    ]
    assert sorted(joined_rows) == to_sorted_tuples(
        records_df.join(lookup_df, "delivery_id")
    )


def test_quarantine_shuffles_valid_records_only_for_validation(spark, tmp_path):
    data_dir = build.write_tables(
        tmp_path,
        datasheets=[build.sheet("x.a", model="keyed")],
        deliveries=[build.delivery(delivery_id, "x.a") for delivery_id in (1, 2, 3)],
        csv_records=[
            *make_incompressible_records(1, "x;a"),
            *build.records(2, "id;name", "1;a", "1;b"),
            *build.records(3, "other", "c"),
            *build.records(4, "id;name", "of no delivery"),
        ],
        value_models=[UNIQUE_KEY_MODEL],
    )
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, JOBS["quarantine_bad_records"], data_dir
    )
    assert rows == [
        (1, 1_001, "type", "x;a"),
        (2, 2, "repeated_key", "1;b"),
        (3, 1, "header", "c"),
    ]
    assert 0 < shuffle_bytes < 1.5 * FILE_BYTES
