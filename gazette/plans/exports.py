"""Jobs that export the catalog as DCAT, SQL views and XML transfer files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import manifest
from gazette.functions.text import join_with_pipes
from gazette.operators import dcat
from gazette.operators.addresses import office_uri
from gazette.operators.catalog import public_entries
from gazette.operators.conformance import PinnedModel
from gazette.operators.skew import assign_global_positions
from gazette.operators.views import check_views
from gazette.schemas import RESOURCE_KEY
from gazette.sinks.rdf import export_dcat
from gazette.sinks.transfers import (
    CATALOG_FILE,
    OFFICES_FILE,
    SHEETS_FILE,
    write_catalog,
    write_offices,
    write_sheets,
)
from gazette.sinks.versions import write_version
from gazette.sinks.views import write_view_script
from gazette.sources.tables import Source, open_tables
from gazette.sources.transfer_lines import CATALOG, SHEETS, Container, open_transfer
from gazette.sources.transfers import (
    SHEET_FILE,
    load_catalog,
    load_offices,
    sheet_documents,
)
from gazette.workspace import run_concurrently, resolve_output_folder, stage


def dcat_datasets(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Map public entries to DCAT datasets without validating them."""
    tables = open_tables(spark, data_dir)

    def format_period(period: Column) -> Column:
        return F.array_join(
            F.array(period["start_date"], period["end_date"]).cast("array<string>"),
            "/",
            "",
        )

    return dcat.dataset_records(
        public_entries(tables.catalog_entries), tables.settings
    ).select(
        *RESOURCE_KEY,
        "export_id",
        "resource_uri",
        "title",
        "description",
        "issued",
        "modified",
        "creator_name",
        "contact_name",
        "contact_email",
        "landing_page",
        "frequency_uri",
        "publisher_uri",
        *(join_with_pipes(name).alias(name) for name in ("theme_uris", "keywords")),
        join_with_pipes(F.transform("periods", format_period)).alias("periods"),
    )


def dcat_distributions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Map the files of public entries to DCAT distributions, with licence, format and media type."""
    tables = open_tables(spark, data_dir)
    return dcat.distribution_records(
        dcat.dataset_records(public_entries(tables.catalog_entries), tables.settings)
    )


def check_dcat_fields(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find public entries that violate the export rules for required fields, addresses and dates."""
    return dcat.field_violations(
        public_entries(open_tables(spark, data_dir).catalog_entries)
    )


def check_catalog_keys(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find duplicate identifiers, export IDs, URIs and view names."""
    tables = open_tables(spark, data_dir)
    return dcat.repeated_keys(tables.catalog_entries, tables.settings)


def export_dcat_catalog(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write ``opendata.rdf`` and list its datasets. Entries that would spoil it go to ``held_back`` instead."""
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "dcat")
    public_df = public_entries(tables.catalog_entries)
    datasets_df, _ = export_dcat(
        public_df,
        tables.settings,
        f"{output_dir}/{manifest.DCAT_FILE}",
        f"{output_dir}/held_back",
    )
    array_cols = {
        "theme": "theme_uris",
        "keyword": "keywords",
        "period": "periods",
        "distribution": "distributions",
    }
    count_cols = (
        F.size(array_col).alias(f"{name}_count")
        for name, array_col in array_cols.items()
    )
    return datasets_df.select(
        "position", "resource_uri", "export_id", "title", *count_cols
    )


def build_public_views(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write ``views.sql`` with one view per published Parquet file, and return both accepted and rejected views."""
    output_dir = resolve_output_folder(spark, output_dir, "views")
    public_df = public_entries(open_tables(spark, data_dir).catalog_entries)
    views_df = write_version(check_views(public_df), f"{output_dir}/views")
    write_view_script(views_df, f"{output_dir}/views.sql")
    return views_df


def exchange_catalog_xml(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog to ``published-catalog.xtf`` and load it again, as another portal would."""
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'catalog')}/{CATALOG_FILE}"
    entry_count = write_catalog(
        tables.catalog_entries, tables.offices, tables.settings, path
    )
    return load_catalog(spark, path if entry_count else None).select(
        *RESOURCE_KEY,
        "sequence_no",
        "identifier",
        "title",
        "publication_status",
        "issued",
        "modified",
        "license_uri",
        F.col("creator.name").alias("creator_name"),
        "structure_summary.object_count",
        join_with_pipes("keywords").alias("keywords"),
        join_with_pipes("attributes.name").alias("attribute_names"),
        join_with_pipes("distributions.download_url").alias("download_urls"),
    )


def load_office_list(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the offices to ``offices.xtf``, read the file back, and assign sequential agent numbers."""
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'offices')}/{OFFICES_FILE}"
    write_offices(tables.offices, path, tables.models)
    offices_df, _ = assign_global_positions(stage(load_offices(spark, path), "offices"))
    return offices_df.select(
        "identifier",
        F.col("position").cast("int").alias("agent_no"),
        office_uri(F.col("identifier"), tables.settings).alias("office_uri"),
        "name",
        "abbreviation",
        "phone_number",
        "email",
        "office_at_web",
    )


def validate_transfer_files(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return all metadata model violations in the editors' datasheet files and both exported transfer files.

    ``origin`` is ``repository`` or ``export``, and ``identifier`` names the invalid datasheet or entry.
    """
    tables, output_dir = open_tables(spark, data_dir), resolve_output_folder(
        spark, output_dir, "transfers"
    )
    _, entry_count, (sheet_model, catalog_model) = run_concurrently(
        spark,
        lambda: write_sheets(
            tables.datasheets, f"{output_dir}/{SHEETS_FILE}", models=tables.models
        ),
        lambda: write_catalog(
            tables.catalog_entries,
            tables.offices,
            tables.settings,
            f"{output_dir}/{CATALOG_FILE}",
        ),
        lambda: (tables.sheet_model, tables.catalog_model),
    )

    def validate_export(
        file_name: str, container: Container, model: PinnedModel
    ) -> DataFrame:
        violations_df = model.violations(
            open_transfer(spark, f"{output_dir}/{file_name}", container)
        )
        return violations_df.select(F.lit("export"), F.lit(file_name), "*")

    sheet_files_df = tables.sheet_files.filter(F.col("file_path").rlike(SHEET_FILE))
    violations_df = sheet_model.violations(sheet_documents(sheet_files_df)).drop(
        "is_sheet_file"
    )
    violations_df = violations_df.select(F.lit("repository").alias("origin"), "*")
    violations_df = violations_df.union(
        validate_export(SHEETS_FILE, SHEETS, sheet_model)
    )
    return (
        violations_df.union(validate_export(CATALOG_FILE, CATALOG, catalog_model))
        if entry_count
        else violations_df
    )
