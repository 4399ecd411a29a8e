"""Validate, merge and version datasheets as whole nested records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import (
    explode_faults,
    first_violated_rule,
    is_true,
    violated_rule_names,
)
from gazette.functions.text import has_duplicates, is_blank
from gazette.operators.requests import (
    SUBMISSION_ORDER,
    key_by_topic,
    filter_single_sheet_deliveries,
)
from gazette.operators.skew import with_row_number
from gazette.schemas import DATASET, ISSUE, SERIES, STATUSES
from gazette.workspace import stage


def root_kind() -> Column:
    return F.when(F.col("is_series"), SERIES).otherwise(DATASET)


def with_rule_violations(sheets: DataFrame, offices: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules that each sheet violates."""

    def is_unknown_status(status: Column) -> Column:
        return ~is_true(status.isin(STATUSES))

    def has_reversed_period(periods: Column) -> Column:
        return F.exists(
            periods, lambda period: period["start_date"] > period["end_date"]
        )

    def has_blank(array_col: str) -> Column:
        return F.exists(array_col, lambda text: is_blank(text))

    rules = {
        "identifier": is_blank("identifier"),
        "title": is_blank("title"),
        "description": is_blank("description"),
        "status": is_unknown_status(F.col("publication_status"))
        | F.exists("issues.publication_status", is_unknown_status),
        "creator": F.isnull("_office"),
        "issue_key": has_blank("issues.identifier") | has_blank("issues.issue_label"),
        "repeated_label": has_duplicates("issues.issue_label"),
        "coverage": has_reversed_period(F.col("temporal_coverage"))
        | F.exists("issues.temporal_coverage", has_reversed_period),
    }
    office_ids = offices.select(F.col("identifier").alias("_office"))
    with_office = sheets.join(
        office_ids, F.col("creator_ref") == F.col("_office"), "left"
    )
    return with_office.withColumn(
        "broken_rules", F.array_compact(violated_rule_names(rules))
    ).drop("_office")


def count_sheet_violations(incoming: DataFrame, offices: DataFrame) -> DataFrame:
    """Count the sheets that violate each rule per delivery, as ``(delivery_id, rule, sheets)``."""
    violations = explode_faults(with_rule_violations(incoming, offices), "broken_rules")
    return violations.groupBy("delivery_id", F.col("fault").alias("rule")).agg(
        F.count("*").cast("int").alias("sheets")
    )


def check_creators(sheets: DataFrame, offices: DataFrame) -> DataFrame:
    """Flag whether each accepted sheet's creator is a ``known`` office. Renamed or closed offices no longer match."""
    known_offices = offices.select(
        F.col("identifier").alias("creator_ref"), F.lit(True).alias("known")
    )
    with_office = key_by_topic(sheets).join(known_offices, "creator_ref", "left")
    return with_office.select(
        "topic", "creator_ref", "publication_status", is_true("known").alias("known")
    )


def select_candidates(
    requests: DataFrame, incoming: DataFrame, datasheets: DataFrame
) -> DataFrame:
    """Return the requests with exactly one sheet, which must match the request's topic and that topic's kind."""
    sheet_keys = filter_single_sheet_deliveries(
        incoming.select("delivery_id", F.col("identifier").alias("topic"), "is_series")
    )
    conflicting_kinds = datasheets.select(
        F.col("identifier").alias("topic"), (~F.col("is_series")).alias("is_series")
    )
    return requests.join(
        sheet_keys, ["delivery_id", "topic", "is_series"], "left_semi"
    ).join(conflicting_kinds, ["topic", "is_series"], "left_anti")


def aggregate_candidates(candidates: DataFrame) -> DataFrame:
    """Return each topic's candidate count (``offers``) and its ``earliest`` and ``latest_replacing`` submissions."""
    submission = F.struct(*SUBMISSION_ORDER)
    return candidates.groupBy("topic").agg(
        F.count("*").alias("offers"),
        F.min(submission).alias("earliest"),
        F.max(F.when(F.col("replaces_metadata"), submission)).alias("latest_replacing"),
    )


def merge_candidate_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge per-batch candidate aggregates into one row per topic."""
    return aggregates.groupBy("topic").agg(
        F.sum("offers").alias("offers"),
        F.min("earliest").alias("earliest"),
        F.max("latest_replacing").alias("latest_replacing"),
    )


def fetch_sheets(
    selected_keys: DataFrame, incoming: DataFrame, datasheets: DataFrame
) -> DataFrame:
    """Join each ``(topic, delivery_id)`` to that delivery's sheet, or to the existing datasheet if the ID is null."""
    sheets = incoming.unionByName(
        datasheets, allowMissingColumns=True
    ).withColumnRenamed("delivery_id", "_source")
    join_condition = (F.col("topic") == F.col("identifier")) & F.equal_null(
        "delivery_id", "_source"
    )
    return selected_keys.join(sheets, join_condition).drop("_source")


def resolve_candidates(aggregates: DataFrame, datasheets: DataFrame) -> DataFrame:
    """Add the ``delivery_id`` of each topic's selected sheet, or null if the existing datasheet is retained.

    Select the latest candidate that replaces metadata. If there is none, use the earliest, but only for new topics.
    """
    existing_topics = datasheets.select(
        F.col("identifier").alias("topic"), F.lit(True).alias("known")
    )
    initial_id = F.when(F.isnull("known"), F.col("earliest.delivery_id"))
    selected_id = F.coalesce("latest_replacing.delivery_id", initial_id)
    return (
        aggregates.join(existing_topics, "topic", "left")
        .withColumn("delivery_id", selected_id)
        .drop("known")
    )


def get_selected_sheets(
    candidates: DataFrame, incoming: DataFrame, datasheets: DataFrame
) -> DataFrame:
    """Return the incoming sheet selected for each topic. Selection uses only keys; full rows are fetched afterwards."""
    selected_ids = stage(
        resolve_candidates(aggregate_candidates(candidates), datasheets)
        .select("delivery_id")
        .dropna(),
        "winners",
    )
    return incoming.join(selected_ids, "delivery_id", "left_semi")


def upsert_sheets(
    candidates: DataFrame, incoming: DataFrame, datasheets: DataFrame
) -> DataFrame:
    """Upsert the selected sheets, returning one whole sheet per topic with ``action`` and ``delivery_id``."""
    selected = get_selected_sheets(candidates, incoming, datasheets)
    existing = datasheets.select("identifier", F.lit("replaced").alias("action"))
    changed = selected.join(existing, "identifier", "left").fillna("added", ["action"])
    unchanged = datasheets.join(selected, "identifier", "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return unchanged.unionByName(changed, allowMissingColumns=True)


def merge_repository(repository_sheets: DataFrame, datasheets: DataFrame) -> DataFrame:
    """Upsert whole sheets from the editors' repository, recording the ``action`` for each topic.

    A sheet that would change a dataset into a series or vice versa is rejected, and the existing one is retained.
    """
    new_is_series = F.col("new.is_series")
    old_is_series = F.col("old.is_series")
    action = first_violated_rule(
        {
            "added": F.isnull(old_is_series),
            "kept": F.isnull(new_is_series),
            "refused": new_is_series != old_is_series,
        },
        "replaced",
    )
    sheet = F.when(action.isin("added", "replaced"), F.col("new")).otherwise(
        F.col("old")
    )
    sheet_struct = F.struct(*datasheets.columns)
    joined = repository_sheets.select("identifier", sheet_struct.alias("new")).join(
        datasheets.select("identifier", sheet_struct.alias("old")), "identifier", "full"
    )
    return joined.select(sheet.alias("sheet"), action.alias("action")).select(
        "sheet.*", "action"
    )


def build_version_history(
    candidates: DataFrame, incoming: DataFrame, datasheets: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of every sheet that took effect, with its ``version_no`` and validity interval."""
    initial = (
        aggregate_candidates(candidates)
        .join(key_by_topic(datasheets), "topic", "left_anti")
        .select("topic", "earliest.*")
    )
    replacements = candidates.filter("replaces_metadata").select(
        "topic", *SUBMISSION_ORDER
    )
    # An existing datasheet has no submission time. Nulls sort first, so it becomes version 1.
    version_starts = (
        initial.union(replacements)
        .distinct()
        .unionByName(key_by_topic(datasheets).select("topic"), True)
    )
    versions = with_row_number(
        version_starts, ["topic"], SUBMISSION_ORDER, "version_no"
    )
    version_no = F.col("version_no")
    submitted_at = F.col("submitted_at")
    version_ends = versions.select(
        "topic", (version_no - 1).alias("version_no"), submitted_at.alias("valid_to")
    )
    intervals = versions.join(version_ends, ["topic", "version_no"], "left").select(
        "topic",
        version_no.cast("int"),
        "delivery_id",
        submitted_at.alias("valid_from"),
        "valid_to",
    )
    return fetch_sheets(intervals, incoming, datasheets)


def extend_version_history(
    history: DataFrame,
    candidates: DataFrame,
    incoming: DataFrame,
    datasheets: DataFrame,
) -> DataFrame:
    """Extend a ``history`` from ``build_version_history`` with new candidates, preserving all existing versions.

    If a topic already has a history, its current datasheet results from it and is not counted as another version.
    """
    sheet_cols = datasheets.columns
    unversioned = datasheets.join(
        history.select("identifier").distinct(), "identifier", "left_anti"
    ).select(*sheet_cols)
    delivered = history.filter(F.isnotnull("delivery_id"))
    replayed = delivered.withColumns(
        {"submitted_at": F.col("valid_from"), "replaces_metadata": F.lit(True)}
    )

    def merge_with_history(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.join(delivered, "delivery_id", "left_anti")
            .select(*columns)
            .union(replayed.select(*columns))
        )

    return build_version_history(
        merge_with_history(candidates, "topic", *SUBMISSION_ORDER, "replaces_metadata"),
        merge_with_history(incoming, "delivery_id", *sheet_cols),
        unversioned.union(history.filter(F.isnull("delivery_id")).select(*sheet_cols)),
    )


def write_back_dates(
    sheets: DataFrame, datasheets: DataFrame, entries: DataFrame
) -> DataFrame:
    """Replace manually edited ``issued`` and ``modified`` dates with the system-managed ones.

    Catalog dates take precedence over those of the accepted version. A root that was never accepted
    keeps its own dates, as does an issue that is neither accepted nor in the catalog.
    """
    dates = F.struct("issued", "modified")
    entry = F.col("entry")
    accepted = F.col("accepted")
    entry_dates = entries.select(
        "kind", F.col("topic").alias("identifier"), "label", dates.alias("entry")
    )

    issue_key = ["identifier", "label"]
    accepted_issues = datasheets.select(
        "identifier",
        F.inline(
            F.arrays_zip(
                F.col("issues.issue_label").alias("label"),
                "issues.issued",
                "issues.modified",
            )
        ),
    ).select(*issue_key, dates.alias("accepted"))
    # collect_list only regroups one sheet's labels, so each list is bounded by the size of its source array.
    system_issue_dates = (
        sheets.select(
            "identifier", F.posexplode("issues.issue_label").alias("index", "label")
        )
        .join(entry_dates.filter(F.col("kind") == ISSUE), issue_key, "left")
        .join(accepted_issues, issue_key, "left")
        .groupBy("identifier")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", entry, accepted))).alias(
                "owned"
            )
        )
    )

    def update_issue_dates(issue: Column, system_dates: Column) -> Column:
        entry = system_dates["entry"]
        accepted = system_dates["accepted"]
        issued = F.when(F.isnull(F.coalesce(entry, accepted)), issue["issued"])
        modified = F.when(
            F.isnull(entry), F.coalesce(accepted["modified"], issue["modified"])
        )
        return issue.withField(
            "issued", issued.otherwise(F.coalesce(entry, accepted)["issued"])
        ).withField("modified", modified.otherwise(entry["modified"]))

    is_new = F.isnull(accepted)
    issued = F.col("issued")
    modified = F.col("modified")
    root_entries = entry_dates.filter(
        (F.col("kind") != ISSUE) & (F.col("label") == "")
    ).drop("label")
    return (
        sheets.withColumn("kind", root_kind())
        .join(root_entries, ["kind", "identifier"], "left")
        .join(
            datasheets.select("identifier", dates.alias("accepted")),
            "identifier",
            "left",
        )
        .join(system_issue_dates, "identifier", "left")
        .withColumns(
            {
                "issued": F.when(is_new, issued).otherwise(
                    F.coalesce("entry.issued", "accepted.issued")
                ),
                "modified": F.when(is_new, modified).otherwise(
                    F.coalesce("entry.modified", "accepted.modified", modified)
                ),
                "issues": F.coalesce(
                    F.zip_with("issues", "owned", update_issue_dates), "issues"
                ),
            }
        )
        .select(*sheets.columns)
    )
