"""Derive the target resources of delivery requests and validate request consistency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import violations
from gazette.functions.text import trim_whitespace
from gazette.functions.values import to_portal_date
from gazette.schemas import DATASET, ISSUE, RESOURCE_KEY, SERIES

UPLOAD_MODE = "delivery"
REPOSITORY_MODE = "repository-metadata"
MAX_LABEL_LENGTH = 100

# Deliveries are applied in this order, regardless of arrival time.
SUBMISSION_ORDER = ["submitted_at", "delivery_id"]


def describe_requests(deliveries: DataFrame) -> DataFrame:
    """Derive each delivery's target key ``(kind, topic, label)``, submission date and content flags."""
    is_series = F.col("is_series")
    label = F.coalesce(trim_whitespace("label"), F.lit(""))
    has_data = F.isnotnull("data_file")
    has_metadata = F.isnotnull("metadata_file")
    return deliveries.select(
        "delivery_id",
        F.when(is_series, ISSUE).otherwise(DATASET).alias("kind"),
        "topic",
        F.when(is_series, label).otherwise("").alias("label"),
        "is_series",
        "publication_mode",
        "submitted_at",
        to_portal_date("submitted_at").alias("day"),
        F.length(label).alias("label_length"),
        has_data.alias("has_data"),
        (has_data | has_metadata).alias("has_upload"),
        (has_metadata | (F.col("publication_mode") == REPOSITORY_MODE)).alias(
            "replaces_metadata"
        ),
    )


def key_by_topic(sheets: DataFrame) -> DataFrame:
    """Copy ``identifier`` to ``topic``, the join key used by requests."""
    return sheets.withColumn("topic", F.col("identifier"))


def filter_single_sheet_deliveries(incoming: DataFrame) -> DataFrame:
    """Return the incoming sheets of deliveries that contain exactly one sheet."""
    first_values = [
        F.first(name).alias(name) for name in incoming.columns if name != "delivery_id"
    ]
    with_counts = incoming.groupBy("delivery_id").agg(
        F.count("*").alias("_sheets"), *first_values
    )
    return with_counts.filter(F.col("_sheets") == 1).drop("_sheets")


def find_request_violations(
    requests: DataFrame,
    incoming: DataFrame,
    accepted: DataFrame,
    join_keys: Sequence[str] = ("topic",),
) -> DataFrame:
    """Return ``(delivery_id, topic, rule)`` for each conflict between mode, uploads, label, sheet and accepted topic.

    ``accepted`` holds the sheets in effect and is joined to the requests on ``join_keys``.
    """
    sheet_summary = incoming.groupBy("delivery_id").agg(
        F.count("*").alias("sheets"),
        F.first("identifier").alias("sheet_identifier"),
        F.first("is_series").alias("sheet_is_series"),
    )
    accepted_kinds = accepted.select(
        *join_keys, F.col("is_series").alias("accepted_is_series")
    )
    mode = F.col("publication_mode")
    is_series = F.col("is_series")
    has_upload = F.col("has_upload")
    has_data = F.col("has_data")
    has_one_sheet = F.col("sheets").eqNullSafe(1)
    sheet_matches = F.equal_null("sheet_identifier", "topic") & (
        F.col("sheet_is_series") == is_series
    )
    return violations(
        requests.join(accepted_kinds, list(join_keys), "left").join(
            sheet_summary, "delivery_id", "left"
        ),
        ["delivery_id", "topic"],
        {
            "unknown_mode": ~mode.isin(UPLOAD_MODE, REPOSITORY_MODE),
            "uploads_not_allowed": (mode == REPOSITORY_MODE) & has_upload,
            "nothing_uploaded": (mode == UPLOAD_MODE) & ~has_upload,
            "sheet_count": ~has_one_sheet,
            "sheet_mismatch": has_one_sheet & ~sheet_matches,
            "kind_changed": F.col("accepted_is_series") != is_series,
            "label_missing": is_series & has_data & (F.col("label") == ""),
            "label_too_long": has_data & (F.col("label_length") > MAX_LABEL_LENGTH),
        },
    )


def has_target_resource() -> Column:
    """Return whether a request includes data and identifies its target dataset or issue."""
    return F.col("has_data") & (~F.col("is_series") | (F.col("label") != ""))


def aggregate_targets(requests: DataFrame) -> DataFrame:
    """Aggregate data deliveries per resource; a delivery for an issue also counts towards its series.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    target = F.struct("kind", "label")
    series = F.struct(F.lit(SERIES).alias("kind"), F.lit("").alias("label"))
    targets = F.when(F.col("is_series"), F.array(target, series)).otherwise(
        F.array(target)
    )
    return (
        requests.filter(has_target_resource())
        .select("topic", "day", *SUBMISSION_ORDER, F.inline(targets))
        .groupBy(*RESOURCE_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max(F.struct(*SUBMISSION_ORDER))["delivery_id"].alias("last_delivery_id"),
        )
    )


def filter_matching_targets(targets: DataFrame, sheets: DataFrame) -> DataFrame:
    """Keep the targets whose topic has a sheet of the same kind."""
    topics = sheets.select(
        F.col("identifier").alias("topic"), F.col("is_series").alias("_series")
    )
    with_series_flag = targets.withColumn("_series", F.col("kind") != DATASET)
    return with_series_flag.join(topics, ["topic", "_series"], "left_semi").select(
        *targets.columns
    )


def get_delivered_resources(requests: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one row per resource that receives data and matches the kind of its topic's sheet."""
    return filter_matching_targets(aggregate_targets(requests), sheets)
