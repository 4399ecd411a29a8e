"""Profile delivered data with exact per-file statistics and approximate sketches across files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.values import convert
from gazette.operators.cells import fails_to_convert, with_values
from gazette.operators.delivered_files import DeliveredFiles

COLUMN_KEY = ["delivery_id", "position"]

# 2^14 registers give a standard error of about 0.8%, and exact counts for small sets.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Enough counters to keep the frequency error below 0.2% of the group's value count.
FREQUENCY_COUNTERS = 1500
MIN_FREQUENT_SHARE = 0.015


def profile_columns(files: DeliveredFiles) -> DataFrame:
    """Compute counts, maximum length and most frequent value for each column of every file with a valid header.

    Cells are grouped by value first, so each distinct value is converted and measured only once.
    """
    text, count = F.col("text"), F.col("count")
    value_counts = with_values(
        files.cells().groupBy(*COLUMN_KEY, "column_type", "text").count()
    )
    most_frequent = F.min(
        F.when(F.isnotnull(text), F.struct((-count).alias("rank"), text))
    )
    counts = {
        "cell_count": F.sum(count),
        "null_count": F.sum(F.when(F.isnull(text), count)),
        "failed_count": F.sum(F.when(fails_to_convert(), count)),
        "distinct_count": F.count(text),
    }
    profiles = value_counts.groupBy(*COLUMN_KEY).agg(
        *(total.alias(name) for name, total in counts.items()),
        F.max(F.length(text)).alias("max_length"),
        most_frequent["text"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )
    columns = files.layouts.select("delivery_id", F.inline("columns")).select(
        *COLUMN_KEY, "column_name"
    )
    return columns.join(profiles, COLUMN_KEY, "left").fillna(0, list(counts))


def _non_null_cells(files: DeliveredFiles) -> DataFrame:
    return files.cells().filter(F.isnotnull("text"))


def estimate_distinct_counts(files: DeliveredFiles) -> DataFrame:
    """Return the non-null count and approximate distinct count per topic and column name."""
    value_count = F.count("*")
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("text"), DISTINCT_SKETCH_BITS)
    )
    grouped = _non_null_cells(files).groupBy("topic", "column_name")
    return grouped.agg(
        value_count.alias("value_count"),
        F.least(estimate, value_count).alias("approx_distinct"),
    )


def estimate_quantiles(files: DeliveredFiles) -> DataFrame:
    """Return the exact min and max and approximate quantiles per topic and numeric column name."""
    type_name = F.col("column_type")
    text = F.col("text")
    integer = convert(text, "bigint").cast("double")
    number = F.when(type_name == "bigint", integer).when(
        type_name == "double", convert(text, "double")
    )
    quantiles = F.percentile_approx(
        "number", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _non_null_cells(files)
        .filter(type_name.isin("bigint", "double"))
        .withColumn("number", number)
        .groupBy("topic", "column_name")
        .agg(
            F.count("number").alias("value_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(F.col("value_count") > 0)
    )


def estimate_frequent_values(
    files: DeliveredFiles, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return values with an estimated share of at least ``min_share`` across string columns of the same name.

    Only a bounded-size sketch per column name is shuffled, never the raw values.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("text"),
        F.lit(int(2 / min_share)),
        F.lit(FREQUENCY_COUNTERS),
    )
    grouped = (
        _non_null_cells(files)
        .filter(F.col("column_type") == "string")
        .groupBy("column_name")
    )
    return (
        grouped.agg(F.count("*").alias("value_count"), top_k.alias("top"))
        .select(
            "column_name",
            "value_count",
            F.inline("top").alias("cell_text", "approx_count"),
        )
        .filter(F.col("approx_count") >= F.col("value_count") * min_share)
        .select("column_name", "cell_text", "value_count", "approx_count")
    )


def sum_integer_columns(files: DeliveredFiles) -> DataFrame:
    """Sum each integer column and compute the change from the previous label within its topic.

    ``files`` holds one delivery per documented issue, so a window partition is bounded by one datasheet's issue count.
    """
    is_integer = F.col("column_type") == "bigint"
    number = convert(F.col("text"), "bigint").cast("decimal(38,0)")
    sums = (
        files.cells()
        .filter(is_integer)
        .groupBy("delivery_id", "column_name")
        .agg(F.count("text").alias("value_count"), F.sum(number).alias("total"))
    )
    columns = files.layouts.select("*", F.inline("columns")).filter(is_integer)
    issue_window = Window.partitionBy("topic", "column_name").orderBy("label")
    return (
        columns.join(sums, ["delivery_id", "column_name"], "left")
        .fillna(0, ["value_count"])
        .select(
            "topic",
            "label",
            "column_name",
            "delivery_id",
            "value_count",
            "total",
            F.lag("label").over(issue_window).alias("previous_label"),
            (F.col("total") - F.lag("total").over(issue_window)).alias("change"),
        )
    )
