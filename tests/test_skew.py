"""Tests for operators that distribute a skewed key across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gazette.operators import skew
from gazette.operators.skew import (
    DeliveryLookup,
    join_skewed_aggregate,
    with_row_number,
    assign_global_positions,
    with_running_sums,
    pair_with_previous,
)
from gazette.plans.intake import load_contracts
from gazette.session import FORCE_SKEW_JOIN_CONF
from gazette.sources.tables import Tables
from tests.support import builders as build
from tests.support.compare import assert_same_rows, to_sorted_tuples

ROW_COUNT = 6000

# Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows count as skew.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
}


@pytest.fixture
def rows(spark, spark_conf, monkeypatch):
    """Return a DataFrame with half its rows in one group too large for a task, and disable partition coalescing."""
    monkeypatch.setattr(skew, "TASK_ROWS", ROW_COUNT // 10)
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = F.col("id")
    group_key = F.when(row_id % 2 == 0, 7).otherwise(row_id % 300)
    return spark.range(0, ROW_COUNT, numPartitions=8).select(
        "id", group_key.alias("group"), (F.hash(row_id) % 5).alias("time")
    )


def max_partition_rows(df) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("by", [["group"], ["id"]], ids=["in slices", "in a window"])
def test_running_sums_match_window_without_partition_skew(rows, by):
    result_df = with_running_sums(
        rows, by, ["time", "id"], place=F.lit(1), total=F.col("time")
    )
    window = Window.partitionBy(*by).orderBy("time", "id")
    assert_same_rows(
        result_df,
        rows.withColumns(
            {"place": F.rank().over(window), "total": F.sum("time").over(window)}
        ),
    )
    assert max_partition_rows(result_df) < ROW_COUNT / 2


def test_row_numbering_handles_empty_input(rows):
    assert (
        with_row_number(rows.filter("id < 0"), ["group"], ["id"], "place").count() == 0
    )
    ranked_df, row_count = assign_global_positions(rows.filter("id < 0"))
    assert ranked_df.count() == row_count == 0


def test_global_positions_match_rank_without_partition_skew(rows):
    keys_df = rows.select("time", "id")
    ranked_df, row_count = assign_global_positions(keys_df)
    assert_same_rows(
        ranked_df,
        keys_df.withColumn("position", F.rank().over(Window.orderBy("time", "id"))),
    )
    assert row_count == ROW_COUNT
    assert max_partition_rows(ranked_df) < ROW_COUNT / 2


def test_pair_with_previous_matches_lag(rows):
    previous_id = (
        F.lag("id")
        .over(Window.partitionBy("group").orderBy("time", "id"))
        .alias("before")
    )
    assert_same_rows(
        pair_with_previous(rows, ["group"], ["time", "id"], "id", "before"),
        rows.select("id", previous_id).dropna(),
    )


def test_aggregate_join_splits_hot_key_across_tasks(rows, spark_conf):
    spark_conf(LOW_THRESHOLD_CONF)
    counts_df = rows.groupBy("group").count()
    assert_same_rows(
        join_skewed_aggregate(rows, counts_df, ["group"]), rows.join(counts_df, "group")
    )
    assert (
        max_partition_rows(join_skewed_aggregate(rows, counts_df, ["group"]))
        < ROW_COUNT / 2
        <= max_partition_rows(rows.join(counts_df, "group"))
    )


def test_lookup_above_broadcast_threshold_is_joined_in_blocks(spark, rows):
    records_df = rows.select(
        F.col("group").alias("delivery_id"), F.col("id").alias("record_no")
    )
    lookup_df = spark.range(5, 400).select(
        F.col("id").alias("delivery_id"), (F.col("id") * 2).alias("twice")
    )
    block_joined_df = DeliveryLookup(
        lookup_df, broadcast_bytes=100, block_rows=100
    ).join(records_df)
    assert_same_rows(block_joined_df, records_df.join(lookup_df, "delivery_id"))
    assert_same_rows(DeliveryLookup(lookup_df).join(records_df), block_joined_df)
    assert (
        "Broadcast"
        not in block_joined_df._jdf.queryExecution().executedPlan().toString()
    )
    hot_key_df = block_joined_df.select(
        F.spark_partition_id().alias("task"), "delivery_id"
    ).filter("delivery_id = 7")
    assert len(to_sorted_tuples(hot_key_df.distinct())) > 4


def test_staging_measures_uncompressed_lookup_size(spark, monkeypatch):
    text = F.when(F.col("id") > 0, F.lit("ä" * 500))
    columns = F.array_repeat(
        F.struct(text.alias("name"), F.create_map(F.lit("note"), text).alias("notes")),
        10,
    )
    lookup_df = spark.range(101).select(
        F.col("id").alias("delivery_id"), columns.alias("columns")
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000_000)
    lookup = DeliveryLookup.staged(lookup_df, "lookup")
    assert 2_000_000 < lookup.size == DeliveryLookup(lookup_df).size < 2_200_000
    joined_df = lookup.join(
        lookup_df.select("delivery_id", F.lit(1).alias("record_no"))
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    for empty_df in (
        lookup_df.limit(0),
        lookup_df.join(lookup_df.select("delivery_id"), "delivery_id", "left_anti"),
    ):
        assert DeliveryLookup.staged(empty_df, "lookup").size == 0


def test_skew_join_splits_hot_topic_without_model_in_external_session(spark, tmp_path):
    external_session = spark.newSession()
    for key, value in (
        LOW_THRESHOLD_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ).items():
        external_session.conf.set(key, value)
    assert external_session.conf.get(FORCE_SKEW_JOIN_CONF) == "false"
    deliveries = [build.delivery(i, f"t.{i % 2 * i}") for i in range(ROW_COUNT)]
    sheets = [
        build.sheet("t.0"),
        build.sheet("t.1", model="m", issues=[build.issue("1")]),
    ]
    data_dir = build.write_tables(
        tmp_path,
        deliveries=deliveries,
        datasheets=sheets,
        value_models=[{"model": "m"}],
    )
    tables = Tables(external_session, data_dir)
    contracts_df = load_contracts(
        tables.replacing(deliveries=tables.deliveries.repartition(8)), with_models=True
    )
    assert len(contracts_df.collect()) == ROW_COUNT
    plan = (
        contracts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("Join(skew=true) [topic") == 2
    assert max_partition_rows(contracts_df) < ROW_COUNT / 4
