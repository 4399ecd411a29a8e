"""Streaming job for vote result files on a polling day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators.skew import repartition_if_needed
from gazette.operators.vote_conversion import (
    POLLING_DAY_KEY,
    RECEIPT_ORDER,
    CheckedVoteFiles,
)
from gazette.operators.vote_parts import split_vote_files
from gazette.operators.vote_totals import compute_sender_totals
from gazette.sources.tables import Source, open_tables
from gazette.streaming.runner import StreamOptions, UpsertTable, run_stream
from gazette.workspace import run_concurrently, resolve_output_folder

METRIC_COLUMNS = ["municipalities", "counted", "ballots", "yes_votes", "no_votes"]


def stream_vote_files(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Validate result files as they arrive and upsert each vote's totals into the ``results`` table.

    There is one row per sender and polling day, holding the votes of one file (at most 999). The most recently
    received file wins, so an older file that arrives late has no effect. Rejected files go to ``quarantine``.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "live-votes")
    results_table = UpsertTable(
        spark, f"{output_dir}/results", POLLING_DAY_KEY, RECEIPT_ORDER
    )
    quarantine_table = UpsertTable(spark, f"{output_dir}/quarantine", ["file_id"])

    def process_batch(files: DataFrame, batch_id: int) -> None:
        checked = CheckedVoteFiles(
            split_vote_files(
                repartition_if_needed(files), namespaces=tables.vote_namespaces
            )
        )
        votes = F.sort_array(
            F.collect_list(F.struct("geschaeft_id", *METRIC_COLUMNS))
        ).alias("votes")

        def upsert_results() -> None:
            polling_day_totals = (
                compute_sender_totals(checked.results())
                .groupBy(*POLLING_DAY_KEY)
                .agg(votes)
            )
            results_table.upsert(
                polling_day_totals.join(checked.current, POLLING_DAY_KEY), batch_id
            )

        run_concurrently(
            spark,
            upsert_results,
            lambda: quarantine_table.upsert(checked.quarantine(files), batch_id),
        )

    run_stream(
        tables.stream("vote_files", pace.files_per_batch),
        process_batch,
        output_dir,
        pace,
    )
    votes = results_table.read().select(*POLLING_DAY_KEY, "file_id", F.inline("votes"))
    return votes.select(*POLLING_DAY_KEY, "geschaeft_id", "file_id", *METRIC_COLUMNS)
