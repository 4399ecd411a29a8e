"""Streaming job that verifies uploads against their public read-backs."""

from pyspark.sql import DataFrame, SparkSession

from gazette.operators.releases import FILE_KEY, pair_copies, verification_status
from gazette.sources.tables import Source, open_tables
from gazette.streaming.runner import StreamOptions, UpsertTable, run_stream
from gazette.workspace import resolve_output_folder


def stream_release_readback(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Match each upload to its read-back, regardless of arrival order, and update each release's ``status``.

    State holds two digests per file and no content. A stream-stream join would have to buffer whole rows
    and could not report files that are still unmatched.
    """
    output_dir = resolve_output_folder(spark, output_dir, "live-readback")
    files_table = UpsertTable(spark, f"{output_dir}/files", FILE_KEY)
    status_table = UpsertTable(spark, f"{output_dir}/status", ["release_id"])

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        status_table.upsert(
            verification_status(files_table.upsert_and_read(updates, batch_id)),
            batch_id,
        )

    files = open_tables(spark, data_dir).stream("release_files", pace.files_per_batch)
    run_stream(pair_copies(files), process_batch, output_dir, pace)
    return status_table.read()
