"""Resolve and validate data contracts: the columns a delivery's sheet declares and the model that constrains them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import (
    any_of,
    first_violated_rule,
    find_first_struct,
    is_true,
    violations,
)
from gazette.functions.text import is_blank, or_empty, size_or_zero, null_if_blank
from gazette.functions.values import UNSUPPORTED, column_type
from gazette.operators.requests import filter_single_sheet_deliveries
from gazette.operators.skew import join_nullable_key
from gazette.schemas import RESOURCE_KEY

# Maps each value kind to the declared column types that can never satisfy its rule.
CONFLICTING_TYPES = {
    "number": ["date", "timestamp_ntz"],
    "date": ["bigint", "double", "boolean", "timestamp_ntz"],
}


def _declaration(model: Column, attributes: Column) -> Column:
    """Build a struct of the model and attributes that a sheet or issue declares, each null if unspecified."""
    column_specs = F.arrays_zip(
        *(attributes[name].alias(name) for name in ("name", "data_type", "mandatory"))
    )
    return F.struct(
        null_if_blank(model).alias("model"),
        F.when(size_or_zero(attributes["name"]) > 0, column_specs).alias("attributes"),
    )


def _with_declarations(
    requests: DataFrame,
    incoming: DataFrame,
    accepted: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Add the ``root`` and target ``issue`` declarations from each delivery's effective sheet."""
    declaration = _declaration(F.col("model"), F.col("attributes"))
    issues = F.arrays_zip(
        F.col("issues.issue_label").alias("label"), "issues.model", "issues.attributes"
    )

    incoming_sheets = filter_single_sheet_deliveries(
        incoming.select(
            "delivery_id", declaration.alias("own_root"), issues.alias("own_issues")
        )
    )
    incoming_issue = find_first_struct("own_issues", "label", F.col("label"))
    incoming_declaration = _declaration(
        incoming_issue["model"], incoming_issue["attributes"]
    )
    # Join accepted issues by label to avoid copying a large series' full issue list to every delivery.
    accepted_issues = accepted.select(*join_keys, F.inline(issues)).select(
        *join_keys, "label", declaration.alias("issue")
    )

    use_incoming = F.col("replaces_metadata") | F.isnull("root")
    effective_declarations = {
        "root": F.when(use_incoming, F.col("own_root")).otherwise(F.col("root")),
        "issue": F.when(
            F.col("is_series"),
            F.when(use_incoming, incoming_declaration).otherwise(F.col("issue")),
        ),
    }
    return (
        requests.join(
            accepted.select(*join_keys, declaration.alias("root")),
            list(join_keys),
            "left",
        )
        .join(accepted_issues, [*join_keys, "label"], "left")
        .join(incoming_sheets, "delivery_id", "left")
        .withColumns(effective_declarations)
    )


def resolve_contracts(
    requests: DataFrame,
    incoming: DataFrame,
    accepted: DataFrame,
    join_keys: Sequence[str] = ("topic",),
) -> DataFrame:
    """Return each data delivery with its ``model`` and ``declared`` columns, each null if unspecified.

    A delivery uses its incoming sheet if it replaces metadata or its topic is new. Otherwise it uses the
    row of ``accepted`` that matches on ``join_keys``. An issue's own model and attributes take
    precedence over those of its series.
    """

    def build_column_spec(attribute: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("position"),
            attribute["name"].alias("column_name"),
            column_type(attribute["data_type"]).alias("column_type"),
            is_true(attribute["mandatory"]).alias("mandatory"),
        )

    return (
        _with_declarations(requests.filter("has_data"), incoming, accepted, join_keys)
        .withColumn("model", F.coalesce("issue.model", "root.model"))
        .withColumn(
            "declared",
            F.transform(
                F.coalesce("issue.attributes", "root.attributes"), build_column_spec
            ),
        )
        .withColumn(
            "has_unsupported_type",
            F.array_contains("declared.column_type", UNSUPPORTED),
        )
        .select(
            "delivery_id",
            *RESOURCE_KEY,
            "submitted_at",
            "model",
            "declared",
            "has_unsupported_type"
        )
    )


def with_value_models(contracts: DataFrame, value_models: DataFrame) -> DataFrame:
    """Add each model's ``field_rules`` and ``unique_keys``. ``model_known`` is null if no model is set."""
    salt_columns = (
        ["delivery_id"] if "delivery_id" in contracts.columns else RESOURCE_KEY
    )
    joined = join_nullable_key(
        contracts,
        value_models.withColumn("model_known", F.lit(True)),
        "model",
        salt_columns,
    )
    return joined.withColumn(
        "model_known", F.when(F.isnotnull("model"), is_true("model_known"))
    )


def find_contract_violations(contracts: DataFrame) -> DataFrame:
    """Return ``(delivery_id, rule)`` for contracts that no file could satisfy."""
    rules = {
        "unsupported_type": F.col("has_unsupported_type"),
        "unknown_model": ~F.col("model_known"),
    }
    return violations(contracts, ["delivery_id"], rules)


def find_model_mismatches(resources: DataFrame, value_models: DataFrame) -> DataFrame:
    """Find schema mismatches between each resource's declared attributes and its value model.

    Report the first violated ``rule`` per column. If either side has duplicate names, the first is used.
    """
    attribute = F.col("attribute")
    constraints = F.col("limits")
    name = F.col("column_name")
    key_names = F.flatten(F.array_compact("unique_keys"))
    all_names = F.array_distinct(
        F.concat(*map(or_empty, ["attributes.name", "field_rules.name", key_names]))
    )
    # An unknown model is reported once, with a null column name.
    names_to_check = F.when(~F.col("model_known"), F.array(F.lit(None))).when(
        size_or_zero("attributes") > 0, all_names
    )
    type_conflicts = (
        (constraints["value_kind"] == kind)
        & column_type(attribute["data_type"]).isin(types)
        for kind, types in CONFLICTING_TYPES.items()
    )
    column_rule = first_violated_rule(
        {
            "key_without_column": F.isnull(attribute)
            & F.array_contains(key_names, name),
            "rule_without_column": F.isnull(attribute),
            "column_without_rule": F.isnull(constraints),
            "type_conflict": any_of(type_conflicts),
            "mandatory_differs": is_true(attribute["mandatory"])
            != is_true(constraints["mandatory"]),
        }
    )
    rule = F.when(~F.col("model_known"), "unknown_model").when(
        F.isnotnull(name), column_rule
    )
    return (
        with_value_models(resources.filter(~is_blank("model")), value_models)
        .withColumn("column_name", F.explode(names_to_check))
        .withColumn("attribute", find_first_struct("attributes", "name", name))
        .withColumn("limits", find_first_struct("field_rules", "name", name))
        .select(*RESOURCE_KEY, "model", name, rule.alias("rule"))
        .filter(F.isnotnull("rule"))
    )
