"""Catalog jobs: reconcile the catalog with datasheets and deliveries, and build summary reports."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.rules import is_true
from gazette.functions.text import join_with_pipes, size_or_zero
from gazette.operators import addresses, catalog, changes, reconcile, resources
from gazette.operators.requests import get_delivered_resources
from gazette.schemas import DATASET, ISSUE, RESOURCE_KEY, SERIES
from gazette.sinks.bucketed import Stored, buckets_for, read_bucketed, write_bucketed
from gazette.sinks.versions import has_version
from gazette.sources.tables import Source, Tables, open_tables
from gazette.workspace import run_concurrently, resolve_output_folder, stage

# Reports take the run date as an argument so they are reproducible; the CLI passes today's date.
DEFAULT_RUN_DATE = datetime.date(2027, 1, 1)


def _stage_delivered_resources(tables: Tables) -> DataFrame:
    return stage(
        get_delivered_resources(tables.requests, tables.datasheets), "delivered"
    )


def provisional_issues(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build non-public placeholder entries for issues whose data arrived before their metadata."""
    tables = open_tables(spark, data_dir)
    delivered_df = _stage_delivered_resources(tables)
    undocumented_df = resources.find_undocumented_issues(
        delivered_df, tables.datasheets
    )
    catalog_keys_df = tables.catalog_entries.select(
        *RESOURCE_KEY, F.lit(True).alias("in_catalog")
    )
    return (
        resources.build_provisional_resources(undocumented_df, tables.datasheets)
        .join(delivered_df, RESOURCE_KEY)
        .join(catalog_keys_df, RESOURCE_KEY, "left")
        .select(
            "topic",
            "label",
            "identifier",
            "title",
            "description",
            "publication_status",
            "is_current_issue",
            "issued",
            "modified",
            "model",
            join_with_pipes("attributes.name").alias("attribute_names"),
            "deliveries",
            is_true("in_catalog").alias("in_catalog"),
        )
    )


def reconcile_resources(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert current metadata and new data into a new version of the ``resources`` table. No rows are deleted.

    The first version is based on the input ``catalog_entries``, and each later one on the previous version.
    Versions are bucketed by resource key, so later runs never shuffle the stored rows.
    """
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'reconciled')}/resources"
    stored = (
        read_bucketed(spark, path)
        if has_version(spark, path)
        else Stored(tables.catalog_entries)
    )
    delivered_df, n_stored = run_concurrently(
        spark, lambda: _stage_delivered_resources(tables), stored.rows.count
    )
    joined_df = reconcile.line_up(stored.rows, tables.datasheets, delivered_df)
    merged_df = reconcile.select_fields(
        joined_df,
        {"delivered": reconcile.is_delivered()} | reconcile.descriptive_fields(),
    )
    n_buckets = buckets_for(max(n_stored, delivered_df.count()))
    return write_bucketed(
        merged_df, path, RESOURCE_KEY, n_buckets, in_place=n_buckets == stored.n_buckets
    )


def diff_catalog(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the catalog changes that accepted datasheets and data deliveries would cause, per resource and field.

    Builds the full next catalog except for row and column counts, so no delivered file is read.
    """
    tables = open_tables(spark, data_dir)
    stored_df = tables.catalog_entries
    next_df = reconcile.next_catalog(
        stored_df,
        tables.datasheets,
        tables.offices,
        tables.settings,
        _stage_delivered_resources(tables),
    )
    return changes.diff_entries(stored_df, next_df)


def retain_withdrawn_resources(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Refresh each entry's contact, list fields and codes from its datasheet; withdrawn entries keep stored values."""
    tables = open_tables(spark, data_dir)
    collection_cols = reconcile.collection_fields()

    def resolve_codes(sheet_field: str, catalog_field: str) -> Column:
        return reconcile.unless_withdrawn(
            F.col(f"current.{sheet_field}"), F.col(f"stored.{catalog_field}.code")
        )

    fields = {
        "withdrawn": reconcile.is_withdrawn(),
        "contact_email": collection_cols["contact_point"]["email"],
        "keywords": join_with_pipes(collection_cols["keywords"]),
        "theme_codes": join_with_pipes(resolve_codes("themes", "themes")),
        "attribute_names": join_with_pipes(collection_cols["attributes"]["name"]),
        "period_count": size_or_zero(collection_cols["temporal_coverage"]),
        "access_code": resolve_codes("access_level", "access_rights"),
        "frequency_code": resolve_codes("accrual_periodicity", "accrual_periodicity"),
    }
    return reconcile.select_fields(
        reconcile.line_up(tables.catalog_entries, tables.datasheets), fields
    )


def carry_forward_licences(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Carry forward catalog-only fields: licence and origin always, and the quality summary until new data arrives."""
    tables = open_tables(spark, data_dir)
    delivered_df = get_delivered_resources(tables.requests, tables.datasheets)
    entries_df = tables.catalog_entries
    resources_df = reconcile.known_resources(
        entries_df, reconcile.join_series_terms(delivered_df, entries_df)
    )
    carried_cols = reconcile.carried_fields()
    quality = carried_cols.pop("quality_summary")
    fields = {
        "is_new": reconcile.is_new(),
        "delivered": reconcile.is_delivered(),
        **carried_cols,
        "quality_status": quality["status"],
        "quality_errors": quality["errors"],
        "validated_at": quality["validated_at"],
        "report_url": quality["report_url"],
    }
    return reconcile.select_fields(resources_df, fields)


def map_vocabularies(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Map each resource's theme, access and frequency codes to vocabulary URIs."""
    tables = open_tables(spark, data_dir)
    return resources.resolve_vocabulary_terms(
        resources.documented_resources(tables.datasheets), tables.settings
    )


def attach_offices(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each entry's creator and publisher, refreshed from the office list where possible."""
    tables = open_tables(spark, data_dir)
    joined_df = reconcile.line_up(tables.catalog_entries, tables.datasheets)
    creator, publisher = reconcile.office_fields().values()
    fields = {
        "creator_source": reconcile.creator_source(),
        "creator_uri": creator["office_uri"],
        **{
            f"creator_{name}": creator[name]
            for name in ("name", "abbreviation", "email")
        },
        "creator_web": creator["office_at_web"],
        "publisher_uri": publisher["office_uri"],
        "publisher_name": publisher["name"],
    }
    return reconcile.select_fields(
        reconcile.join_offices(joined_df, tables.offices, tables.settings), fields
    )


def resource_uris(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build the public URI and landing page URL of every documented dataset, series and issue."""
    tables = open_tables(spark, data_dir)
    identifier = F.col("identifier")
    return resources.documented_resources(tables.datasheets).select(
        *RESOURCE_KEY,
        identifier,
        addresses.resource_uri(identifier, tables.settings).alias("resource_uri"),
        addresses.landing_page(identifier, tables.settings).alias("landing_page"),
    )


def resolve_file_names(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resolve the three file names of each data delivery, reusing published names and flagging unsafe ones."""
    tables = open_tables(spark, data_dir)
    return addresses.assign_file_names(tables.requests, tables.catalog_entries)


def shared_download_names(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find download name collisions, where a delivery for one entry would overwrite another entry's file."""
    return addresses.find_file_name_collisions(
        open_tables(spark, data_dir).catalog_entries
    )


def upsert_distributions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the distributions of each dataset and issue: exactly three if delivered, otherwise the stored ones."""
    tables = open_tables(spark, data_dir)
    joined_df = reconcile.line_up(
        tables.catalog_entries, tables.datasheets, _stage_delivered_resources(tables)
    )
    distributions = reconcile.address_fields(tables.settings)["distributions"]
    return (
        joined_df.filter(F.col("kind").isin(DATASET, ISSUE))
        .select(*RESOURCE_KEY, F.posexplode(distributions).alias("index", "file"))
        .select(
            *RESOURCE_KEY,
            (F.col("index") + 1).alias("position"),
            "file.format",
            "file.distribution_uri",
            "file.access_url",
            "file.download_url",
        )
    )


def series_representative(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the representative issue that supplies the row and column counts of each series."""
    entries_df = open_tables(spark, data_dir).catalog_entries
    return (
        entries_df.filter(F.col("kind") == SERIES)
        .select("topic")
        .join(catalog.representative_issues(entries_df), "topic", "left")
        .select(
            "topic",
            "issue_count",
            "shown.label",
            "shown.identifier",
            "shown.structure_summary.*",
        )
        .fillna(0, ["issue_count"])
    )


def published_resources(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return public entries: published datasets and published issues of published series, including past issues."""
    return catalog.public_entries(open_tables(spark, data_dir).catalog_entries).select(
        *RESOURCE_KEY,
        "identifier",
        "title",
        is_true("is_current_issue").alias("is_current_issue"),
        "modified",
        "landing_page",
    )


def catalog_header(
    spark: SparkSession, data_dir: Source, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a single row with the catalog's date, publisher, agents and public counts."""
    tables = open_tables(spark, data_dir)
    return catalog.summarize(
        tables.catalog_entries, tables.offices, tables.settings, run_date
    )


def catalog_facets(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count public entries, topics and data rows by theme, keyword, creator, frequency and format."""
    return catalog.facet_counts(
        catalog.public_entries(open_tables(spark, data_dir).catalog_entries)
    )


def overdue_topics(
    spark: SparkSession, data_dir: Source, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find published topics whose latest data is older than their declared update frequency allows."""
    tables = open_tables(spark, data_dir)
    delivered_df = get_delivered_resources(tables.requests, tables.datasheets)
    return catalog.overdue(
        tables.datasheets, tables.catalog_entries, delivered_df, run_date
    )
