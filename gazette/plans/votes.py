"""Jobs that read, validate, convert and publish vote result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.functions.rules import explode_faults
from gazette.operators import vote_archive, vote_checks, vote_rows
from gazette.operators.vote_conversion import POLLING_DAY_KEY, CheckedVoteFiles
from gazette.operators.vote_parts import is_first_part
from gazette.operators.vote_rows import CIRCLE_KEY
from gazette.sinks.uploads import with_copies
from gazette.sinks.versions import (
    has_version,
    new_version,
    read_latest,
    replace_partitions,
    write_version,
)
from gazette.sinks.vote_csv import export_archive, write_vote_files
from gazette.sources.tables import Source, open_tables
from gazette.workspace import run_concurrently, resolve_output_folder, stage


def _load_file_headers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Load one row per file, excluding its vote counts."""
    return (
        open_tables(spark, data_dir)
        .vote_documents(with_results=False)
        .filter(is_first_part())
    )


def _load_circles(spark: SparkSession, data_dir: Source) -> DataFrame:
    return vote_rows.explode_circles(open_tables(spark, data_dir).vote_documents())


def _load_parsed_circles(spark: SparkSession, data_dir: Source) -> DataFrame:
    return vote_rows.with_parsed_values(_load_circles(spark, data_dir))


def _load_checked_files(spark: SparkSession, data_dir: Source) -> CheckedVoteFiles:
    return CheckedVoteFiles(open_tables(spark, data_dir).vote_documents())


def scan_vote_headers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the header and control totals of each file. A malformed file never blocks the others."""
    return vote_rows.file_headers(_load_file_headers(spark, data_dir))


def flatten_vote_results(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return one row per counting circle, with the circle's and the vote's fields as raw strings."""
    return _load_circles(spark, data_dir).select(*CIRCLE_KEY, *vote_rows.TEXT_FIELDS)


def pick_voter_subtotals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Extract each circle's voter subtotals by residence and by sex, ignoring those broken down by both."""
    return vote_rows.voter_subtotals(_load_circles(spark, data_dir))


def type_vote_results(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Strictly parse each circle's polling day, counts, turnout and timestamps into typed columns."""
    circles_df = _load_parsed_circles(spark, data_dir)
    return circles_df.select(
        *CIRCLE_KEY, "geschaeft_id", "gemeinde_bfs_nr", "parsed.*", "failed_fields"
    )


def check_vote_files(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find file-level rule violations: format, control total, dates, keys and cardinalities."""
    checked_df = vote_checks.with_file_faults(_load_file_headers(spark, data_dir))
    return explode_faults(checked_df, "file_faults").select(
        "file_id", F.col("fault").alias("rule")
    )


def check_parent_votes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find counter-proposals and tie-break questions that do not reference a proposal in the same file."""
    checked_df = vote_checks.with_parent_faults(_load_file_headers(spark, data_dir))
    return explode_faults(checked_df, "parent_faults").select("file_id", "fault.*")


def check_vote_fields(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find result fields that are missing, duplicated or malformed."""
    checked_df = vote_checks.with_field_faults(_load_parsed_circles(spark, data_dir))
    return explode_faults(checked_df, "field_faults").select(*CIRCLE_KEY, "fault.*")


def check_ballot_balance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """The circles whose ballots or answers do not add up, or whose turnout exceeds 100 percent."""
    checked_df = vote_checks.with_balance_faults(_load_parsed_circles(spark, data_dir))
    return explode_faults(checked_df, "balance_faults").select(*CIRCLE_KEY, "fault.*")


def repeated_federal_ids(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return one warning per file that contains duplicate federal IDs. Warnings never cause a rejection."""
    return vote_checks.federal_id_warnings(
        vote_checks.with_federal_repeats(_load_file_headers(spark, data_dir))
    )


def convert_vote_files(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Convert the latest accepted file per sender and polling day to CSV under ``results``.

    Each file is fully validated before writing, so a rejected file leaves that day's CSV unchanged.
    The ``violations`` and ``warnings`` tables cover all input files. Returns the written results.
    """
    output_dir = resolve_output_folder(spark, output_dir, "votes")
    checked_files = _load_checked_files(spark, data_dir)
    results_df = checked_files.results().drop("file_id")
    run_concurrently(
        spark,
        lambda: write_vote_files(results_df, f"{output_dir}/results"),
        lambda: write_version(checked_files.violations(), f"{output_dir}/violations"),
        lambda: write_version(checked_files.warnings(), f"{output_dir}/warnings"),
    )
    return results_df


def vote_file_verdicts(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Classify each file as rejected, superseded or current, and write rejected files to the ``quarantine`` table.

    Rejected files streamed from a folder are copied to ``rejected_files``, and ``file_uri`` points to the copy.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "votes")
    checked_files = _load_checked_files(spark, tables)
    rejected_df = checked_files.quarantine(tables.vote_files)
    if "file_uri" in rejected_df.columns:
        with new_version(spark, f"{output_dir}/rejected_files") as version_dir:
            rejected_df = with_copies(rejected_df, version_dir)
    write_version(rejected_df, f"{output_dir}/quarantine")
    return checked_files.verdicts()


def vote_redelivery_changes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare municipal results between consecutive accepted files to detect corrections to final counts."""
    return _load_checked_files(spark, data_dir).changes()


def upsert_vote_archive(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the converted results into the ``vote_archive`` table, replacing whole polling days.

    The first run seeds the table from the input archive. Subsequent runs rewrite only days with incoming results.
    All partitions are committed atomically, so an interrupted run leaves the table unchanged.
    """
    tables = open_tables(spark, data_dir)
    schema = schemas.TABLE_SCHEMAS["vote_archive"]
    path = f"{resolve_output_folder(spark, output_dir, 'archive')}/vote_archive"
    checked_files = _load_checked_files(spark, tables)
    existing_df = affected_df = tables.vote_archive
    if has_version(spark, path):
        existing_df = read_latest(spark, path, schema)
        affected_df = vote_archive.filter_to_polling_days(
            existing_df, checked_files.current
        )
    replace_partitions(
        vote_archive.replace_polling_days(affected_df, checked_files.results()),
        path,
        "abstimmungstag",
    )
    return vote_archive.describe_merge(
        existing_df, checked_files.current, read_latest(spark, path, schema)
    )


def publish_vote_dataset(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write results that conform to the dataset model as CSV and Parquet under ``dataset``, per sender and day.

    A day is skipped if any string or count exceeds the model's limits; the invalid rows are listed in ``violations``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "vote-dataset")
    results_df = vote_archive.with_dataset_violations(
        _load_checked_files(spark, data_dir).results()
    )
    verdicts_df = stage(
        vote_archive.summarize_dataset_violations(results_df), "dataset-verdicts"
    )
    valid_df = results_df.join(
        verdicts_df.filter("published"), POLLING_DAY_KEY, "left_semi"
    )
    run_concurrently(
        spark,
        lambda: write_vote_files(
            valid_df,
            f"{output_dir}/dataset",
            vote_archive.DATASET_COLUMNS,
            ["csv", "parquet"],
        ),
        lambda: write_version(
            vote_archive.filter_dataset_violations(results_df),
            f"{output_dir}/violations",
        ),
    )
    return verdicts_df


def export_vote_csv(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the archive as one sorted CSV file per sender and polling day, and return every record."""
    return export_archive(
        open_tables(spark, data_dir).vote_archive,
        resolve_output_folder(spark, output_dir, "vote-csv"),
    )
