"""Validate external files for import: catalogs from other portals and value models from editors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import first_violated_rule
from gazette.functions.text import has_duplicates
from gazette.operators.skew import join_skewed_aggregate
from gazette.schemas import ISSUE

LOADED_STATUSES = ["added", "replaced"]

_KEY_TYPE = "struct<identifier string, rule string, value string>"


def find_duplicate_entry_keys(entries: DataFrame) -> DataFrame:
    """Return ``(file_id, identifier, rule, value)`` for duplicate identifiers or per-topic issue labels in a file."""
    identifier = F.struct(
        "identifier", F.lit("repeated_identifier"), "identifier"
    ).cast(_KEY_TYPE)
    label = F.when(
        F.col("kind") == ISSUE,
        F.struct("topic", F.lit("repeated_label"), "label").cast(_KEY_TYPE),
    )
    keys = entries.select("file_id", F.inline(F.array(identifier, label))).dropna()
    return keys.groupBy(*keys.columns).count().filter("count > 1").drop("count")


def validate_model_files(parsed: DataFrame, value_models: DataFrame) -> DataFrame:
    """Add a ``status`` and rejection ``reason`` to the output of ``parse_model_files``, which should be staged."""
    rules = {
        "not_in_grammar": F.isnull("model"),
        "repeated_field": has_duplicates("field_rules.name"),
        "reversed_range": F.exists(
            "field_rules", lambda rule: rule["min_value"] > rule["max_value"]
        ),
        "unknown_key_field": F.size(
            F.array_except(F.flatten("unique_keys"), "field_rules.name")
        )
        > 0,
    }
    files = parsed.withColumn("reason", first_violated_rule(rules))
    invalid = files.filter(F.isnotnull("reason"))
    invalid = invalid.withColumn(
        "status", F.when(F.isnull("model"), "unreadable").otherwise("invalid")
    )

    valid = files.filter(F.isnull("reason"))
    stored = value_models.select("model", F.lit(True).alias("is_stored"))
    model_counts = valid.groupBy("model").count().join(stored, "model", "left")
    status = first_violated_rule(
        {"conflict": F.col("count") > 1, "replaced": F.col("is_stored")},
        otherwise="added",
    )
    classified = join_skewed_aggregate(
        valid, model_counts.select("model", status.alias("status")), ["model"]
    )
    return invalid.unionByName(
        classified.withColumn(
            "reason", F.when(F.col("status") == "conflict", "defined_twice")
        )
    )


def upsert_value_models(
    value_models: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Upsert the loaded models, fully replacing stored models of the same name and keeping the rest."""
    loaded = validated_files.filter(F.col("status").isin(LOADED_STATUSES)).select(
        value_models.columns
    )
    return value_models.join(loaded, "model", "left_anti").unionByName(loaded)
