"""Flatten sheets into resources: one row per dataset, series and issue, keyed by ``(kind, topic, label)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import first_violated_rule, is_true
from gazette.functions.text import or_empty, short_digest, size_or_zero, null_if_blank
from gazette.functions.values import column_type
from gazette.operators.requests import key_by_topic
from gazette.operators.sheets import root_kind
from gazette.schemas import ISSUE, OPTIONAL_TEXTS, RESOURCE_KEY
from gazette.settings import Settings

UNREVIEWED = "in_review"

OVERRIDABLE_LISTS = ["attributes", "temporal_coverage"]
SERIES_FIELDS = ["creator_ref", "access_level", "contact_point", "themes", "keywords"]
BASIC_FIELDS = [
    "identifier",
    "title",
    "description",
    "publication_status",
    "issued",
    "modified",
]
SHARED_FIELDS = [
    *BASIC_FIELDS,
    *OPTIONAL_TEXTS,
    *OVERRIDABLE_LISTS,
    "accrual_periodicity",
]
RESOURCE_FIELDS = [*SHARED_FIELDS, "is_current_issue", *SERIES_FIELDS]


def _as_resource(sheets: DataFrame, **overrides: Column) -> DataFrame:
    """Select the resource columns from the sheet's root, applying ``overrides``."""
    fields = {
        "topic": F.col("identifier"),
        "is_current_issue": F.lit(False),
    } | overrides
    column_names = [*RESOURCE_KEY, *RESOURCE_FIELDS]
    return sheets.select(
        *(fields[name].alias(name) if name in fields else name for name in column_names)
    )


def _default_title(label: Column) -> Column:
    return F.concat("title", F.lit(" "), label)


def root_resources(sheets: DataFrame) -> DataFrame:
    """Return the dataset and series resources as declared in their sheets."""
    return _as_resource(sheets, kind=root_kind(), label=F.lit(""))


def explode_issues(sheets: DataFrame) -> DataFrame:
    """Return one row per ``issue`` with its series' fields. Issues are nested, so no join is needed."""
    return sheets.withColumn("issue", F.explode("issues")).drop("issues")


def has_issue_override(list_name: str) -> Column:
    return size_or_zero(f"issue.{list_name}") > 0


def effective_list(list_name: str) -> Column:
    """Return the issue's list if it is non-empty, otherwise the series' list. The two are never merged."""
    return F.when(has_issue_override(list_name), F.col(f"issue.{list_name}")).otherwise(
        F.col(list_name)
    )


def issue_resources(sheets: DataFrame) -> DataFrame:
    """Return issues with defaults inherited from their series. An unpublished series overrides the issue's status."""
    label = F.col("issue.issue_label")
    status = F.col("publication_status")
    return _as_resource(
        explode_issues(sheets),
        kind=F.lit(ISSUE),
        label=label,
        identifier=F.col("issue.identifier"),
        issued=F.col("issue.issued"),
        is_current_issue=is_true("issue.is_current_issue"),
        title=F.coalesce(null_if_blank("issue.title"), _default_title(label)),
        publication_status=F.when(
            status == "published", F.col("issue.publication_status")
        ).otherwise(status),
        **{
            name: F.coalesce(null_if_blank(f"issue.{name}"), name)
            for name in ["description", *OPTIONAL_TEXTS]
        },
        **{
            name: F.coalesce(f"issue.{name}", name)
            for name in ["modified", "accrual_periodicity"]
        },
        **{name: effective_list(name) for name in OVERRIDABLE_LISTS},
    )


def documented_resources(sheets: DataFrame) -> DataFrame:
    """Return all root and issue resources in the sheets, without a join or a shuffle."""
    return root_resources(sheets).unionByName(issue_resources(sheets))


def find_undocumented_issues(delivered: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the delivered issues that are not listed in their series' sheet."""
    documented = key_by_topic(sheets).select(
        "topic", F.explode("issues.issue_label").alias("label")
    )
    return delivered.filter(F.col("kind") == ISSUE).join(
        documented, ["topic", "label"], "left_anti"
    )


def build_provisional_resources(
    undocumented: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Build a non-public placeholder for each undocumented issue, using only its series' metadata."""
    label = F.col("label")
    return _as_resource(
        undocumented.select(*RESOURCE_KEY).join(key_by_topic(sheets), "topic"),
        identifier=F.concat("topic", F.lit("_issue_"), short_digest(label)),
        title=_default_title(label),
        publication_status=F.lit(UNREVIEWED),
        issued=F.lit(None).cast("date"),
    )


def current_resources(sheets: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return all resources that currently have metadata: documented resources and provisional issues."""
    provisional = build_provisional_resources(
        find_undocumented_issues(delivered, sheets), sheets
    )
    return documented_resources(sheets).unionByName(provisional)


def resolve_vocabulary_terms(resources: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per theme, access and frequency code that the settings map to a URI."""
    codes = {
        "theme": F.col("themes"),
        "access": F.array("access_level"),
        "frequency": F.array("accrual_periodicity"),
    }
    codes_by_vocabulary = F.map_from_arrays(
        F.lit(list(codes)), F.array(*codes.values())
    )
    vocabulary = F.col("vocabulary")
    code = F.col("code")
    uri = F.coalesce(
        *(F.when(vocabulary == name, settings.uri_of(name, code)) for name in codes)
    )
    return (
        resources.select(
            *RESOURCE_KEY, F.explode(codes_by_vocabulary).alias("vocabulary", "codes")
        )
        .select(*RESOURCE_KEY, vocabulary, F.posexplode("codes").alias("index", "code"))
        .select(
            *RESOURCE_KEY,
            vocabulary,
            (F.col("index") + 1).alias("position"),
            code,
            uri.alias("uri"),
        )
        .filter(F.isnotnull("uri"))
    )


def detect_schema_drift(sheets: DataFrame) -> DataFrame:
    """Find columns that are added, removed or retyped between consecutive issues, without a shuffle."""

    def get_issue_columns(index: Column) -> Column:
        issue_attributes = F.get("own_attributes", index)
        return or_empty(
            F.when(size_or_zero(issue_attributes) > 0, issue_attributes).otherwise(
                F.col("attributes")
            )
        )

    def get_column_type(side: str) -> Column:
        position = F.array_position(f"{side}.name", F.col("column_name")).cast("int")
        return F.when(
            position > 0, column_type(F.get(side, position - 1)["data_type"])
        ).alias(f"{side}_type")

    index = F.col("index")
    issue_pairs = (
        key_by_topic(sheets)
        .withColumns(
            {
                "labels": F.col("issues.issue_label"),
                "own_attributes": F.col("issues.attributes"),
            }
        )
        .select("*", F.posexplode("labels").alias("index", "label"))
        .filter(index > 0)
        .select(
            "topic",
            "label",
            F.get("labels", index - 1).alias("previous_label"),
            get_issue_columns(index - 1).alias("old"),
            get_issue_columns(index).alias("new"),
        )
    )
    key_cols = ["topic", "label", "column_name", "previous_label"]
    change = first_violated_rule(
        {"added": F.isnull("old_type"), "removed": F.isnull("new_type")}, "retyped"
    )
    return (
        issue_pairs.withColumn(
            "column_name", F.explode(F.array_union("old.name", "new.name"))
        )
        .select(*key_cols, get_column_type("old"), get_column_type("new"))
        .filter(~F.equal_null("old_type", "new_type"))
        .select(*key_cols, change.alias("change"), "old_type", "new_type")
    )
