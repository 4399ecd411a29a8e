"""Jobs that audit the files of past publication runs."""

from pyspark.sql import DataFrame, SparkSession

from gazette import manifest
from gazette.operators import lineage, releases
from gazette.operators.dcat_links import find_link_violations
from gazette.sources.rdf import read_nodes
from gazette.sources.tables import Source, open_tables
from gazette.workspace import stage


def check_release_readback(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Check that the published copy of each release file matches the staged copy."""
    pairs = releases.pair_copies(open_tables(spark, data_dir).release_files)
    status = releases.readback_status().alias("status")
    return pairs.select(*releases.FILE_KEY, status, "staged_sha256", "public_sha256")


def check_release_manifests(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Check that each release's manifest is valid and references only staged files."""
    return releases.check_manifests(open_tables(spark, data_dir).release_files)


def release_recovery_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report the progress of each publication run and the files that a restart still needs to upload."""
    return releases.recovery_states(
        releases.pair_copies(open_tables(spark, data_dir).release_files)
    )


def check_dcat_links(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find staged DCAT documents with invalid references between their catalog, datasets and publishers."""
    documents = releases.files_named(
        open_tables(spark, data_dir).release_files, releases.STAGED, manifest.DCAT_FILE
    )
    return find_link_violations(
        stage(read_nodes(documents, "file_bytes"), "nodes"), "release_id"
    )


def release_lineage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Trace each release's lineage back to its earliest known ancestor."""
    return lineage.trace_lineage(
        lineage.release_sources(open_tables(spark, data_dir).release_files)
    )
