"""Validate deliveries in bulk, with the same results as publishing them sequentially.

A delivery can change its topic's datasheet only if it is validated against its own datasheet: either it
replaces metadata, or the topic has none yet. Its verdict then depends on earlier deliveries only through
the topic's kind, which is immutable once set. The first pass can therefore find all datasheet changes at
once, and the second validates the remaining deliveries against the version in effect at submission.
Two passes are enough for histories of any length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import is_true
from gazette.operators.requests import SUBMISSION_ORDER, key_by_topic
from gazette.operators.skew import (
    join_skewed_aggregate,
    max_group_size,
    with_running_sums,
)
from gazette.operators.verdicts import ACCEPTED, Examiner, with_verdicts
from gazette.workspace import stage

SHEET_VERSION_KEY = ["topic", "sheet_no"]


def _validate_against_own_sheet(
    requests: DataFrame, accepted_sheets: DataFrame, examiner: Examiner
) -> DataFrame:
    """Return all requests, with a ``verdict`` for those governed by their own datasheet and null for the rest."""
    known_topics = accepted_sheets.select("topic", F.lit(True).alias("known"))
    flagged_requests = stage(requests.join(known_topics, "topic", "left"), "requests")
    may_use_own_sheet = F.col("replaces_metadata") | F.isnull("known")
    _, violations = examiner.examine(
        flagged_requests.filter(may_use_own_sheet), accepted_sheets
    )
    tentative = stage(with_verdicts(flagged_requests, violations), "verdicts")

    verdict = F.col("verdict")
    submission = F.struct(*SUBMISSION_ORDER)
    first_accepted = (
        tentative.filter(F.isnull("known") & (verdict == ACCEPTED))
        .groupBy("topic")
        .agg(
            F.min(submission).alias("founded"),
            F.min_by("is_series", submission).alias("founded_as_series"),
        )
    )
    is_after_creation = is_true(submission > F.col("founded"))
    uses_own_sheet = F.col("replaces_metadata") | (
        F.isnull("known") & ~is_after_creation
    )
    changes_kind = is_after_creation & (
        F.col("is_series") != F.col("founded_as_series")
    )
    final = F.when(uses_own_sheet, F.when(changes_kind, "request").otherwise(verdict))
    return join_skewed_aggregate(tentative, first_accepted, ["topic"], "left").select(
        *requests.columns, final.alias("verdict")
    )


def replay_deliveries(
    requests: DataFrame, datasheets: DataFrame, examiner: Examiner
) -> DataFrame:
    """Return each delivery's ``step`` within its topic and its ``verdict``.

    ``sheet_delivery_id`` identifies the delivery whose datasheet is in effect after that step.
    """
    accepted_sheets = key_by_topic(datasheets)
    changes_sheet = F.col("verdict").eqNullSafe(ACCEPTED)
    numbered = with_running_sums(
        _validate_against_own_sheet(requests, accepted_sheets, examiner),
        ["topic"],
        SUBMISSION_ORDER,
        group_bound=max_group_size(requests, ["topic"]),
        step=F.lit(1),
        sheet_no=changes_sheet.cast("int"),
    )
    history = stage(numbered, "history")

    sheet_changes = history.filter(changes_sheet).select(
        *SHEET_VERSION_KEY, "delivery_id"
    )
    delivered_sheets = sheet_changes.join(examiner.incoming_sheets, "delivery_id").drop(
        "delivery_id"
    )
    sheet_versions = accepted_sheets.withColumn("sheet_no", F.lit(0)).unionByName(
        delivered_sheets
    )
    remaining = history.filter(F.isnull("verdict")).drop("verdict")
    _, violations = examiner.examine(remaining, sheet_versions, SHEET_VERSION_KEY)

    validated = history.filter(F.isnotnull("verdict")).unionByName(
        with_verdicts(remaining, violations)
    )
    sheet_sources = sheet_changes.withColumnRenamed("delivery_id", "sheet_delivery_id")
    with_source = validated.join(sheet_sources, SHEET_VERSION_KEY, "left")
    return with_source.select(
        "delivery_id", "topic", "step", "verdict", "sheet_delivery_id"
    )
