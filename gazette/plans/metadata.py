"""Jobs that read, validate, merge, compare and export datasheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.text import join_with_pipes, size_or_zero
from gazette.operators import changes, contracts, inventory, resources, sheets, themes
from gazette.operators.requests import (
    key_by_topic,
    find_request_violations,
    filter_single_sheet_deliveries,
)
from gazette.schemas import OPTIONAL_TEXTS, RESOURCE_KEY
from gazette.sinks.transfers import SHEETS_FILE, write_sheet_files, write_sheets
from gazette.sinks.versions import has_version, read_latest, write_version
from gazette.sources.tables import Source, Tables, open_tables
from gazette.sources.transfers import load_sheets, read_roots, read_sheet_files
from gazette.sources.xml import Value
from gazette.workspace import run_concurrently, resolve_output_folder, stage

LIST_FIELDS = {
    "keywords": "keywords",
    "attribute_names": "attributes.name",
    "issue_labels": "issues.issue_label",
}


def format_list_columns(*names: str) -> list[Column]:
    """Format the given list fields of a sheet as pipe-delimited string columns."""
    return [join_with_pipes(LIST_FIELDS[name]).alias(name) for name in names]


def _root_identifiers(tables: Tables) -> DataFrame:
    return read_roots(tables.sheet_files, {"identifier": Value("identifier")})


def _load_candidates(tables: Tables) -> DataFrame:
    return sheets.select_candidates(
        tables.requests, tables.incoming_sheets, tables.datasheets
    )


def _merge_incoming_sheets(tables: Tables) -> DataFrame:
    return sheets.upsert_sheets(
        _load_candidates(tables), tables.incoming_sheets, tables.datasheets
    )


def scan_datasheet_files(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Load all sheet files into the ``sheets`` table, list malformed files in ``unreadable``, and return a summary."""
    output_dir = resolve_output_folder(spark, output_dir, "sheets")
    roots_df = stage(
        read_sheet_files(open_tables(spark, data_dir).sheet_files).filter(
            "is_sheet_file"
        ),
        "sheet-files",
    )
    parsed_df = roots_df.filter(F.isnotnull("position")).drop(
        "is_sheet_file", "well_formed"
    )
    sheets_df, _ = run_concurrently(
        spark,
        lambda: write_version(parsed_df, f"{output_dir}/sheets"),
        lambda: write_version(
            roots_df.filter(~F.col("well_formed")).select("file_path"),
            f"{output_dir}/unreadable",
        ),
    )
    return sheets_df.select(
        "file_path",
        "position",
        "is_series",
        "identifier",
        "title",
        "description",
        "publication_status",
        "creator_ref",
        F.col("contact_point.email").alias("contact_email"),
        "modified",
        *format_list_columns(*LIST_FIELDS),
        size_or_zero("temporal_coverage").alias("coverage_count"),
    )


def check_sheet_inventory(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Check that each topic folder has exactly one sheet, with one root whose identifier matches the folder name."""
    return inventory.check_folders(_root_identifiers(open_tables(spark, data_dir)))


def check_delivery_requests(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find requests whose mode, uploads, label and sheet are inconsistent with each other or with their topic."""
    tables = open_tables(spark, data_dir)
    violations_df = find_request_violations(
        tables.requests, tables.incoming_sheets, key_by_topic(tables.datasheets)
    )
    return violations_df.select("delivery_id", "rule", "topic")


def check_incoming_sheets(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find incoming sheets with blank text fields, an unknown status or creator, invalid issues or reversed periods."""
    tables = open_tables(spark, data_dir)
    return sheets.count_sheet_violations(tables.incoming_sheets, tables.offices)


def check_creator_refs(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Check that the creator of each accepted sheet still exists in the ``offices`` table."""
    tables = open_tables(spark, data_dir)
    return sheets.check_creators(tables.datasheets, tables.offices)


def check_model_agreement(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find column mismatches between each resource's sheet and its value model.

    A mismatch means that a rule is never applied or that no file can satisfy it. This catches it before any delivery.
    """
    tables = open_tables(spark, data_dir)
    return contracts.find_model_mismatches(
        resources.documented_resources(tables.datasheets), tables.value_models
    )


def merge_datasheets(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming sheets into a new version of the ``datasheets`` table, replacing matched sheets in full."""
    path = f"{resolve_output_folder(spark, output_dir, 'merged')}/datasheets"
    merged_df = write_version(
        _merge_incoming_sheets(open_tables(spark, data_dir)), path
    )
    return key_by_topic(merged_df).select(
        "topic",
        "action",
        "delivery_id",
        "is_series",
        "title",
        "publication_status",
        "survey_method",
        *format_list_columns(*LIST_FIELDS),
    )


def write_back_sheet_dates(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the merged sheets with their system-managed dates, and return the dates of every root and issue."""
    tables = open_tables(spark, data_dir)
    merged_df = stage(_merge_incoming_sheets(tables), "merged")
    dated_df = sheets.write_back_dates(
        merged_df, tables.datasheets, tables.catalog_entries
    )
    written_df = write_version(
        dated_df, f"{resolve_output_folder(spark, output_dir, 'dated')}/datasheets"
    )
    root_dates = F.struct(F.lit("").alias("label"), "issued", "modified")
    issue_dates = F.arrays_zip(
        F.col("issues.issue_label").alias("label"), "issues.issued", "issues.modified"
    )
    all_dates = F.coalesce(
        F.array_prepend(issue_dates, root_dates), F.array(root_dates)
    )
    exploded_df = key_by_topic(written_df).select(
        "topic", F.posexplode(all_dates).alias("position", "dates")
    )
    return exploded_df.select("topic", "position", "dates.*")


def datasheet_version_history(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every sheet to ``sheet_history``, and return each version's validity interval.

    Subsequent runs extend the stored history and never delete a version.
    """
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'history')}/sheet_history"
    source_dfs = (_load_candidates(tables), tables.incoming_sheets, tables.datasheets)
    if has_version(spark, path):
        history_df = sheets.extend_version_history(
            read_latest(spark, path), *source_dfs
        )
    else:
        history_df = sheets.build_version_history(*source_dfs)
    return write_version(history_df, path).select(
        "topic",
        "version_no",
        "delivery_id",
        "valid_from",
        "valid_to",
        "title",
        "publication_status",
        size_or_zero("issues").alias("issue_count"),
    )


def diff_releases(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the changes that the deliveries would make to the accepted metadata, per resource and field."""
    tables = open_tables(spark, data_dir)
    updates_df = sheets.get_selected_sheets(
        _load_candidates(tables), tables.incoming_sheets, tables.datasheets
    )
    return changes.diff_sheets(
        tables.datasheets.join(updates_df, "identifier", "left_semi"), updates_df
    )


def flatten_sheet_resources(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flatten datasets, series and issues into one table. Issues inherit missing fields from their series."""
    return resources.documented_resources(
        open_tables(spark, data_dir).datasheets
    ).select(
        *RESOURCE_KEY,
        "identifier",
        "title",
        "description",
        "publication_status",
        "is_current_issue",
        "issued",
        "modified",
        "creator_ref",
        "access_level",
        "accrual_periodicity",
        *OPTIONAL_TEXTS,
    )


def inherit_issue_collections(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resolve each issue's effective attributes and periods (with their source), contact, keywords and themes."""

    def get_list_source(list_name: str) -> Column:
        return F.when(resources.has_issue_override(list_name), "issue").otherwise(
            "series"
        )

    def format_period(period: Column) -> Column:
        dates = (
            period[name].cast("string")
            for name in ("start_date", "end_date", "reference_date")
        )
        return F.array_join(F.array(*dates), "/", "")

    attributes = resources.effective_list("attributes")
    return resources.explode_issues(
        key_by_topic(open_tables(spark, data_dir).datasheets)
    ).select(
        "topic",
        F.col("issue.issue_label").alias("label"),
        get_list_source("attributes").alias("attribute_source"),
        join_with_pipes(attributes["name"]).alias("attribute_names"),
        join_with_pipes(attributes["data_type"]).alias("attribute_types"),
        get_list_source("temporal_coverage").alias("coverage_source"),
        join_with_pipes(
            F.transform(resources.effective_list("temporal_coverage"), format_period)
        ).alias("periods"),
        F.col("contact_point.email").alias("contact_email"),
        *(join_with_pipes(name).alias(name) for name in ("keywords", "themes")),
    )


def issue_schema_drift(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive issues of a series."""
    return resources.detect_schema_drift(open_tables(spark, data_dir).datasheets)


def export_datasheet_files(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    topics: list[str] | None = None,
) -> DataFrame:
    """Write the accepted sheets, or those of some topics, to ``datasheets.xtf`` and read them back."""
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'sheets')}/{SHEETS_FILE}"
    write_sheets(tables.datasheets, path, topics, tables.models)
    return load_sheets(spark, path).select(
        "identifier",
        "basket_no",
        "basket_id",
        "object_id",
        "is_series",
        "title",
        "description",
        "modified",
        *format_list_columns(*LIST_FIELDS),
        size_or_zero(F.flatten("issues.attributes")).alias("issue_attribute_count"),
    )


def export_sheet_tree(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Export each accepted sheet to its own file in the editors' directory layout, and return the file paths.

    Copying the files over the editors' directory tree syncs uploaded changes and system-managed dates back to it.
    """
    tables = open_tables(spark, data_dir)
    paths_df = stage(
        inventory.places_in_tree(tables.datasheets, _root_identifiers(tables)), "places"
    )
    export_df = key_by_topic(tables.datasheets).join(
        paths_df.filter(F.isnotnull("file_path")), "topic"
    )
    write_sheet_files(
        export_df, resolve_output_folder(spark, output_dir, "sheet-tree"), tables.models
    )
    return paths_df


def suggest_themes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Predict a theme for each new topic's sheet, using a model trained on the text of the accepted sheets."""
    tables = open_tables(spark, data_dir)
    identified_df = filter_single_sheet_deliveries(tables.incoming_sheets).filter(
        F.isnotnull("identifier")
    )
    new_sheets_df = identified_df.join(
        tables.datasheets, "identifier", "left_anti"
    ).select(
        "delivery_id",
        "identifier",
        themes.main_theme().alias("declared_theme"),
        *themes.TEXT_COLUMNS,
    )
    candidates_df = stage(new_sheets_df, "new-sheets")
    suggestions_df = themes.predict_themes(
        tables.datasheets, candidates_df, "delivery_id"
    )
    return candidates_df.drop(*themes.TEXT_COLUMNS).join(
        suggestions_df, "delivery_id", "left"
    )
