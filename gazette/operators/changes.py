"""Diff two versions of the metadata by resource and field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from gazette.functions.rules import first_violated_rule, violated_rule_names
from gazette.functions.text import or_empty
from gazette.operators.requests import key_by_topic
from gazette.operators.resources import RESOURCE_FIELDS, root_resources
from gazette.operators.skew import last_per_group
from gazette.schemas import ISSUE, RESOURCE_KEY


def _normalize_nulls(value: Column, data_type: DataType) -> Column:
    """Recursively replace null arrays with empty arrays and null structs with structs of null fields."""
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _normalize_nulls(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            or_empty(value),
            lambda element: _normalize_nulls(element, data_type.elementType),
        )
    return value


def diff_resources(old: DataFrame, new: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` resources, with ``changed_fields`` for the changed ones."""

    def normalize(df: DataFrame) -> DataFrame:
        values = (
            _normalize_nulls(F.col(name), df.schema[name].dataType).alias(name)
            for name in fields
        )
        return df.select(*RESOURCE_KEY, *values, F.lit(True).alias("present"))

    joined = (
        normalize(old)
        .alias("old")
        .join(normalize(new).alias("new"), RESOURCE_KEY, "full")
    )
    changed_names = violated_rule_names(
        {name: ~F.equal_null(f"old.{name}", f"new.{name}") for name in fields}
    )
    change_type = first_violated_rule(
        {"added": F.isnull("old.present"), "removed": F.isnull("new.present")},
        "changed",
    )
    changed_fields = F.when(change_type == "changed", F.array_join(changed_names, "|"))
    changes = joined.select(
        *RESOURCE_KEY,
        change_type.alias("change"),
        changed_fields.alias("changed_fields"),
    )
    return changes.filter(~F.col("changed_fields").eqNullSafe(""))


def _extract_declared_values(sheets: DataFrame) -> DataFrame:
    """Return each resource's declared values, without inheritance. Deduplicate issues by label, keeping the first."""
    issues = (
        key_by_topic(sheets)
        .select("topic", F.posexplode("issues").alias("index", "issue"))
        .select(
            F.lit(ISSUE).alias("kind"),
            "topic",
            (-F.col("index")).alias("precedence"),
            "issue.*",
        )
        .withColumnRenamed("issue_label", "label")
        .filter(F.isnotnull("label"))
    )
    resources = root_resources(sheets).unionByName(issues, allowMissingColumns=True)
    return last_per_group(resources, RESOURCE_KEY, ["precedence"])


def diff_sheets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of sheets by each resource's declared values, ignoring inheritance."""
    return diff_resources(
        _extract_declared_values(old), _extract_declared_values(new), RESOURCE_FIELDS
    )


def diff_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two catalogs. The publisher is ignored because it is the same for all entries."""
    return diff_resources(old, new, new.drop(*RESOURCE_KEY, "publisher").columns)
