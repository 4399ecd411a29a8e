"""Ingestion jobs that parse, validate, cast and convert delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.csv_fields import unescape
from gazette.functions.rules import violations
from gazette.operators import cells, headers
from gazette.operators.contracts import resolve_contracts, with_value_models
from gazette.operators.delivered_files import (
    RECORD_KEY,
    DeliveredFiles,
    count_data_records,
)
from gazette.operators.requests import (
    SUBMISSION_ORDER,
    key_by_topic,
    get_delivered_resources,
)
from gazette.operators.skew import last_per_group
from gazette.operators.table_statistics import (
    compute_column_statistics,
    compute_workbook_statistics,
)
from gazette.operators.verdicts import data_violations, faultless_layouts
from gazette.schemas import DATASET, ISSUE, RESOURCE_KEY
from gazette.sinks.deliveries import write_deliveries
from gazette.sinks.versions import new_version, write_version
from gazette.sinks.workbook import MAX_CELL_LENGTH, MAX_COLUMNS, MAX_ROWS
from gazette.sources.tables import Source, Tables, open_tables
from gazette.workspace import (
    run_concurrently,
    resolve_output_folder,
    stage,
    materialize,
)


def load_contracts(tables: Tables, *, with_models: bool = False) -> DataFrame:
    """Load the data contract of each delivery, optionally with its value model."""
    contracts_df = resolve_contracts(
        tables.requests, tables.incoming_sheets, key_by_topic(tables.datasheets)
    )
    return (
        with_value_models(contracts_df, tables.value_models)
        if with_models
        else contracts_df
    )


def load_delivered_files(
    tables: Tables, *, with_models: bool = False
) -> DeliveredFiles:
    """Load the delivered records with their contracts. Domain and unique key checks require ``with_models``."""
    return DeliveredFiles.under(
        load_contracts(tables, with_models=with_models), tables.csv_records
    )


def resolve_delivery_contracts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the model and the ordered, typed columns that each data delivery must conform to.

    A delivery with no declared columns gets one row at position 0.
    """
    contracts_df = load_contracts(open_tables(spark, data_dir), with_models=True)
    columns_df = contracts_df.select("*", F.inline_outer("declared")).fillna(
        0, ["position"]
    )
    return columns_df.select(
        "delivery_id",
        "position",
        "model",
        "model_known",
        "column_name",
        "column_type",
        "mandatory",
    )


def scan_delivered_csv(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Parse every record into untyped fields, flagging records with a wrong field count or malformed quoting."""
    records_df = headers.scan_records(open_tables(spark, data_dir).csv_records)
    return records_df.select(
        *RECORD_KEY,
        "status",
        F.array_size("fields").alias("field_count"),
        unescape(F.array_join("fields", "|")).alias("field_values"),
    )


def check_csv_headers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find files whose column names are missing, blank, duplicated or different from the declared schema."""
    tables = open_tables(spark, data_dir)
    return headers.explode_header_violations(
        headers.check_headers(load_contracts(tables), tables.csv_records)
    )


def type_delivered_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cast every cell to its declared type and flag cast failures."""
    typed_df = cells.with_values(
        load_delivered_files(open_tables(spark, data_dir)).cells()
    )
    cast_failed = cells.fails_to_convert().alias("failed")
    return typed_df.select(
        *RECORD_KEY, "position", *cells.VALUE_COLUMNS.values(), cast_failed
    )


def check_mandatory_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find cells in mandatory columns that are empty or contain only spaces."""
    files = load_delivered_files(open_tables(spark, data_dir))
    checked_df = files.cells().select(
        *RECORD_KEY, "column_name", cells.missing_value().alias("problem")
    )
    return checked_df.filter(F.isnotnull("problem"))


def check_value_domains(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find cells that violate the range, length, date or mandatory constraints of their value model."""
    files = load_delivered_files(open_tables(spark, data_dir), with_models=True)
    violations_df = files.record_faults(["domain"])
    return violations_df.select(
        *RECORD_KEY, "column_name", "rule", F.col("value").alias("cell_text")
    )


def check_unique_keys(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find duplicate single-column and composite key values within each delivery."""
    files = load_delivered_files(open_tables(spark, data_dir), with_models=True)
    return files.repeated_keys(with_text=True).drop("key_value")


def count_rows_and_columns(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return row and column counts for each dataset and issue from its latest delivery, falling back to the catalog."""
    tables = open_tables(spark, data_dir)
    delivered_df = get_delivered_resources(tables.requests, tables.datasheets)
    sizes_df = count_data_records(tables.csv_records).join(
        headers.read_headers(tables.csv_records), "delivery_id", "left"
    )
    latest_df = delivered_df.withColumnRenamed("last_delivery_id", "delivery_id").join(
        sizes_df, "delivery_id", "left"
    )
    delivery_size = F.struct(
        F.coalesce("object_count", F.lit(0)).alias("object_count"),
        F.array_size("names").alias("attribute_count"),
    )
    return (
        tables.catalog_entries.join(
            latest_df.withColumn("counted", delivery_size), RESOURCE_KEY, "full"
        )
        .filter(F.col("kind").isin(DATASET, ISSUE))
        .withColumn("size", F.coalesce("counted", "structure_summary"))
        .select(*RESOURCE_KEY, "delivery_id", "size.*")
    )


def convert_csv_deliveries(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each valid delivery as typed Parquet alongside its original CSV, and return column statistics.

    Each run creates a new version of ``output_dir`` containing ``tables/<delivery_id>/`` and ``violations``, so a
    delivery with violations has no table even if an earlier run converted it. ``data.parquet`` is a directory of
    part files. The version is committed only once the row counts of each table's parts sum to its record count.
    """
    tables = open_tables(spark, data_dir)
    files = load_delivered_files(tables, with_models=True)
    with new_version(
        spark, resolve_output_folder(spark, output_dir, "converted")
    ) as version_dir:
        violations_df = materialize(
            data_violations(files, tables.input_findings), f"{version_dir}/violations"
        )
        valid_df = stage(faultless_layouts(files, violations_df), "faultless")
        options = {"csv_folder": tables.csv_folder, "parquet_in_parts": True}
        summaries_df = write_deliveries(
            valid_df,
            files.records,
            f"{version_dir}/tables",
            ["csv", "parquet"],
            **options,
        )
        return stage(
            compute_column_statistics(valid_df, summaries_df).drop("longest_text"),
            "columns",
        )


def export_workbooks(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Write the latest valid delivery of each resource to ``<delivery_id>/data.xlsx`` and return its cell counts.

    A table over the worksheet row limit is marked ``too_large`` and is never truncated. The ``beyond_limits`` table
    lists these, plus written workbooks that exceed the column count or cell length limits of spreadsheet programs.
    """
    files = load_delivered_files(open_tables(spark, data_dir))
    output_dir = resolve_output_folder(spark, output_dir, "workbooks")
    valid_df = faultless_layouts(files, files.record_faults(["malformed", "type"]))
    latest_df = stage(
        last_per_group(valid_df, RESOURCE_KEY, SUBMISSION_ORDER), "latest"
    )
    summaries_df = write_deliveries(
        latest_df, files.records, output_dir, ["xlsx"], max_sheet_rows=max_rows
    )
    workbooks_df = stage(
        compute_workbook_statistics(latest_df, summaries_df, max_rows), "workbooks"
    )
    limit_checks = {
        "too_many_rows": F.col("sheet_rows") > max_rows,
        "too_many_columns": F.col("sheet_columns") > MAX_COLUMNS,
        "text_too_long": F.col("longest_text") > MAX_CELL_LENGTH,
    }
    write_version(
        violations(workbooks_df, ["delivery_id"], limit_checks),
        f"{output_dir}/beyond_limits",
    )
    return (
        workbooks_df.join(latest_df, "delivery_id")
        .select(*RESOURCE_KEY, *workbooks_df.columns)
        .drop("longest_text")
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Split all data records into the ``good_records`` and ``quarantine`` tables, and return the quarantined ones."""
    output_dir = resolve_output_folder(spark, output_dir, "quarantine")
    records_df = load_delivered_files(
        open_tables(spark, data_dir), with_models=True
    ).sort_out_records()
    is_valid = F.isnull("reason")
    quarantine_df, _ = run_concurrently(
        spark,
        lambda: write_version(records_df.filter(~is_valid), f"{output_dir}/quarantine"),
        lambda: write_version(
            records_df.filter(is_valid).drop("reason"), f"{output_dir}/good_records"
        ),
    )
    return quarantine_df
