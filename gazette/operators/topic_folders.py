"""Check the readiness of topic folders in the editors' repository, validating each sheet with its model files."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import explode_faults
from gazette.functions.text import is_blank, join_with_pipes
from gazette.operators.conformance import ValidationResult
from gazette.operators.contracts import find_model_mismatches
from gazette.operators.imports import LOADED_STATUSES
from gazette.operators.inventory import FOLDER_KEY, check_folders, in_topic_folders
from gazette.operators.resources import documented_resources
from gazette.operators.sheets import with_rule_violations
from gazette.workspace import stage

# Checks in order of precedence: the first one that fails determines a folder's verdict.
CHECKS = ["inventory", "conformance", "sheet", "kind", "model_file", "agreement"]
READY = "ready"


def list_folders(roots: DataFrame, model_files: DataFrame) -> DataFrame:
    """Build the folder inventory. Folders containing only model files are reported as having no sheet."""
    model_paths = model_files.select(
        "file_path",
        F.lit(False).alias("is_sheet_file"),
        F.lit(False).alias("well_formed"),
    )
    root_paths = roots.select(*model_paths.columns, "position", "identifier")
    return check_folders(root_paths.unionByName(model_paths, allowMissingColumns=True))


def validate_folders(
    folders: DataFrame,
    sheet_files: ValidationResult,
    model_files: DataFrame,
    datasheets: DataFrame,
    value_models: DataFrame,
    offices: DataFrame,
) -> DataFrame:
    """Run all checks and return ``(organisation, folder, check, reason, file_path, detail)`` for each finding.

    ``model_files`` is the output of ``validate_model_files``. A sheet's content is validated only if its folder
    passes the inventory check, because otherwise it is ambiguous which sheet to use.
    """
    is_valid = F.col("verdict") == "ok"
    sheets = (
        in_topic_folders(sheet_files.rows)
        .filter("position = 1")
        .withColumn("identifier", F.col("folder"))
    )
    sheets = stage(
        with_rule_violations(
            sheets.join(folders.filter(is_valid), FOLDER_KEY, "left_semi"), offices
        ),
        "sheets",
    )
    conflicting_kinds = datasheets.select(
        "identifier", (~F.col("is_series")).alias("is_series")
    )
    models = in_topic_folders(model_files)
    is_loaded = F.col("status").isin(LOADED_STATUSES)
    findings = [
        _to_findings(
            "inventory",
            folders.filter(~is_valid).withColumn(
                "file_path", F.concat_ws("/", *FOLDER_KEY)
            ),
            "verdict",
        ),
        _to_findings(
            "conformance",
            in_topic_folders(sheet_files.violations),
            "rule",
            F.concat_ws(": ", "path", "value"),
        ),
        _to_findings("sheet", explode_faults(sheets, "broken_rules"), "fault"),
        _to_findings(
            "kind",
            sheets.join(conflicting_kinds, ["identifier", "is_series"], "left_semi"),
        ),
        _to_findings(
            "model_file", models.filter(~is_loaded), "status", F.col("reason")
        ),
        _find_folder_model_mismatches(sheets, models.filter(is_loaded), value_models),
    ]
    return reduce(DataFrame.union, findings)


def summarize_folder_findings(folders: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each folder's first failing check as ``verdict``, with that check's ``findings`` count and ``reasons``."""
    precedence = F.array_position(F.lit(CHECKS), F.col("check"))
    by_check = findings.groupBy(*FOLDER_KEY, "check").agg(
        F.count("*").alias("findings"),
        join_with_pipes(F.sort_array(F.collect_set("reason"))).alias("reasons"),
    )
    first_failures = by_check.groupBy(*FOLDER_KEY).agg(
        F.min(F.struct(precedence, "check", "findings", "reasons")).alias("first")
    )
    joined = folders.select(*FOLDER_KEY).join(first_failures, FOLDER_KEY, "left")
    summary = joined.select(
        *FOLDER_KEY,
        F.col("first.check").alias("verdict"),
        "first.findings",
        "first.reasons"
    )
    return summary.fillna({"verdict": READY, "findings": 0, "reasons": ""})


def _to_findings(
    check: str,
    df: DataFrame,
    reason_col: str | None = None,
    detail: Column | None = None,
) -> DataFrame:
    fields = {
        "check": check,
        "reason": reason_col and F.col(reason_col),
        "file_path": F.col("file_path"),
        "detail": detail,
    }
    return df.select(
        *FOLDER_KEY,
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )


def _find_folder_model_mismatches(
    sheets: DataFrame, loaded_models: DataFrame, value_models: DataFrame
) -> DataFrame:
    """Find sheet/model mismatches, prefixing each model name with its source: the sheet's folder, else stored models."""

    def with_source_prefix(models: DataFrame, is_local: Column) -> DataFrame:
        return models.withColumn(
            "model", F.concat(F.when(is_local, "own ").otherwise("stored "), "model")
        )

    local_models = (
        loaded_models.select(*FOLDER_KEY, "model")
        .join(sheets, FOLDER_KEY, "left_semi")
        .withColumnRenamed("folder", "topic")
    )
    resources = (
        documented_resources(sheets)
        .filter(~is_blank("model"))
        .join(local_models, ["topic", "model"], "left")
    )
    models = with_source_prefix(value_models, F.lit(False)).union(
        with_source_prefix(loaded_models.select(value_models.columns), F.lit(True))
    )
    mismatches = find_model_mismatches(
        with_source_prefix(resources, F.isnotnull("organisation")), models
    )
    with_paths = mismatches.join(
        sheets.select(*FOLDER_KEY, "file_path"), F.col("topic") == F.col("folder")
    )
    return _to_findings(
        "agreement",
        with_paths,
        "rule",
        F.concat_ws(": ", F.nullif("label", F.lit("")), "model", "column_name"),
    )
