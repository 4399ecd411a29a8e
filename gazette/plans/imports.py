"""Jobs that import external files: other portals' catalogs, and the editors' topic folders and value models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.functions.text import join_with_pipes, null_if_blank
from gazette.operators.contracts import with_value_models
from gazette.operators.delivered_files import DeliveredFiles
from gazette.operators.imports import (
    LOADED_STATUSES,
    validate_model_files,
    find_duplicate_entry_keys,
    upsert_value_models,
)
from gazette.operators.requests import SUBMISSION_ORDER
from gazette.operators.skew import last_per_group
from gazette.operators.topic_folders import (
    validate_folders,
    summarize_folder_findings,
    list_folders,
)
from gazette.operators.verdicts import data_violations, faultless_layouts
from gazette.plans.intake import load_contracts
from gazette.schemas import RESOURCE_KEY
from gazette.sinks.versions import has_version, read_latest, write_version
from gazette.sources.tables import Source, Tables, open_tables
from gazette.sources.transfers import check_catalog_files, check_sheet_files
from gazette.sources.value_models import parse_model_files
from gazette.workspace import run_concurrently, resolve_output_folder, stage


def import_catalog_files(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Load each external portal's latest valid catalog into the ``catalogs`` table and return its entries.

    A file is valid if it conforms to the catalog model and has no duplicate identifiers or labels. Invalid files are
    skipped and recorded in ``unusable`` with their reasons. A loaded catalog replaces all rows for its portal.
    With ``portal_id`` dropped, a portal's rows can be used as its ``catalog_entries``.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "catalogs")
    entries_df, violations_df = check_catalog_files(
        tables.catalog_files, tables.catalog_model
    )
    entries_df = stage(entries_df, "entries")
    duplicates_df = find_duplicate_entry_keys(entries_df)
    invalid_df = write_version(
        violations_df.unionByName(duplicates_df, allowMissingColumns=True),
        f"{output_dir}/unusable",
    )

    valid_df = tables.catalog_files.drop("file_text").join(
        invalid_df.select("file_id").distinct(), "file_id", "left_anti"
    )
    latest_df = stage(
        last_per_group(valid_df, ["portal_id"], ["received_at", "file_id"]).drop(
            "received_at"
        ),
        "chosen",
    )
    entries_df = entries_df.join(latest_df, "file_id")
    entries_df = entries_df.select(
        "portal_id", "file_id", *schemas.column_names(schemas.CATALOG_ENTRY)
    )
    path = f"{output_dir}/catalogs"
    if has_version(spark, path):
        entries_df = entries_df.union(
            read_latest(spark, path).join(latest_df, "portal_id", "left_anti")
        )

    loaded_df = write_version(entries_df, path).join(
        latest_df, "portal_id", "left_semi"
    )
    array_cols = {
        "keywords": "keywords",
        "theme_codes": "themes.code",
        "attribute_names": "attributes.name",
        "download_urls": "distributions.download_url",
    }
    return loaded_df.select(
        "portal_id",
        *RESOURCE_KEY,
        "file_id",
        *(
            null_if_blank(name).alias(name)
            for name in ("identifier", "title", "description", "publication_status")
        ),
        "is_current_issue",
        "issued",
        "modified",
        *(null_if_blank(name).alias(name) for name in ("resource_uri", "license_uri")),
        null_if_blank("creator.name").alias("creator_name"),
        "structure_summary.object_count",
        *(
            join_with_pipes(array_col).alias(name)
            for name, array_col in array_cols.items()
        ),
    )


def import_value_models(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the editors' model files into a new version of the ``value_models`` table and return their fields.

    A loaded model fully replaces the stored one. Invalid files and files that define the same model are
    recorded in ``refused`` with their reasons, and each appears in the result as one row at position 0.
    """
    tables, output_dir = open_tables(spark, data_dir), resolve_output_folder(
        spark, output_dir, "models"
    )
    model_files_df = _load_validated_model_files(tables)
    is_loaded = F.col("status").isin(LOADED_STATUSES)
    loaded_df = model_files_df.filter(is_loaded)
    rejected_df = model_files_df.filter(~is_loaded)
    run_concurrently(
        spark,
        lambda: write_version(
            upsert_value_models(tables.value_models, model_files_df),
            f"{output_dir}/value_models",
        ),
        lambda: write_version(
            rejected_df.select("file_path", "status", "model", "reason"),
            f"{output_dir}/refused",
        ),
    )
    keys = join_with_pipes(
        F.transform("unique_keys", lambda names: F.array_join(names, ","))
    )
    fields_df = loaded_df.select(
        "*", F.posexplode("field_rules").alias("index", "rule")
    ).select(
        "file_path",
        (F.col("index") + 1).alias("position"),
        "status",
        "model",
        "rule.*",
        keys.alias("unique_keys"),
    )
    return fields_df.unionByName(
        rejected_df.select("file_path", F.lit(0).alias("position"), "status"), True
    )


def revalidate_delivered_data(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate the current data against the editors' model files as a dry run, before the models take effect.

    Returns one row per resource whose latest valid delivery declares a model that the files would load. Invalid
    cells and duplicate keys are written to ``violations``; stored models and data are not modified.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "revalidation")
    contracts_df = stage(load_contracts(tables), "contracts")

    def stage_latest_deliveries() -> DataFrame:
        files = DeliveredFiles.under(
            with_value_models(contracts_df, tables.value_models), tables.csv_records
        )
        valid_df = faultless_layouts(files, data_violations(files))
        sizes_df = valid_df.select(
            *RESOURCE_KEY,
            *SUBMISSION_ORDER,
            F.col("object_count").alias("record_count"),
        )
        latest_df = last_per_group(sizes_df, RESOURCE_KEY, SUBMISSION_ORDER)
        return stage(latest_df.select("delivery_id", "record_count"), "in-force")

    current_df, model_files_df = run_concurrently(
        spark, stage_latest_deliveries, lambda: _load_validated_model_files(tables)
    )
    new_models_df = model_files_df.filter(F.col("status").isin(LOADED_STATUSES)).select(
        *tables.value_models.columns
    )
    affected_df = with_value_models(
        contracts_df.join(current_df, "delivery_id"), new_models_df
    ).filter("model_known")
    files = DeliveredFiles.under(affected_df, tables.csv_records)
    targets_df = files.layouts.select(
        *RESOURCE_KEY, "delivery_id", "model", "record_count"
    )

    duplicates_df = files.records_sharing_a_key().withColumnRenamed(
        "key_value", "value"
    )
    errors_df = files.record_faults(["domain"]).drop("reason")
    errors_df = errors_df.unionByName(
        duplicates_df.withColumn("rule", F.lit("repeated_key")),
        allowMissingColumns=True,
    )
    violations_df = write_version(
        errors_df.join(targets_df.drop("record_count"), "delivery_id"),
        f"{output_dir}/violations",
    )
    metrics = {
        "bad_cells": F.count_if(F.isnull("key_no")),
        "repeated_keys": F.count_if(F.col("record_no") == F.col("first_record_no")),
        "bad_records": F.count_distinct("record_no"),
    }
    counts_df = violations_df.groupBy("delivery_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    report_df = targets_df.join(counts_df, "delivery_id", "left").fillna(
        0, list(metrics)
    )
    return report_df.select(
        *targets_df.columns, *metrics, (F.col("bad_records") == 0).alias("still_valid")
    )


def check_topic_folders(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Report whether each of the editors' topic folders is ready to publish, or which check it fails first.

    The checks cover the file inventory, the datasheet's conformance to the pinned model, its content and kind, the
    model files, and consistency between datasheet and model. Models are resolved from the folder first, falling back
    to stored models. All findings are written to ``findings`` with the affected file; stored data is not modified.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "topic-folders")

    def read_sheets() -> tuple:
        sheet_files = check_sheet_files(tables.sheet_files, tables.sheet_model)
        return (
            stage(list_folders(sheet_files.rows, tables.model_files), "topic-folders"),
            sheet_files,
        )

    (folders_df, sheet_files), model_files_df = run_concurrently(
        spark, read_sheets, lambda: _load_validated_model_files(tables)
    )
    findings_df = validate_folders(
        folders_df,
        sheet_files,
        model_files_df,
        tables.datasheets,
        tables.value_models,
        tables.offices,
    )
    return summarize_folder_findings(
        folders_df, write_version(findings_df, f"{output_dir}/findings")
    )


def _load_validated_model_files(tables: Tables) -> DataFrame:
    return validate_model_files(
        stage(parse_model_files(tables.model_files), "model-files"), tables.value_models
    )
