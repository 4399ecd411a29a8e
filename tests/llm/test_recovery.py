"""Tests for corpus operators under task retries on synthetic text, and for checkpoint directory cleanup."""

import random
from pathlib import Path

from pyspark import TaskContext

from gazette.llm.__main__ import main
from gazette.llm.jobs import tokenizer_path
from gazette.llm.packing import pack_documents
from gazette.llm.substrings import remove_repeated_passages
from tests.llm.made_up import DOC_SCHEMA, generate_text, table
from tests.support.compare import assert_same_rows, read_table


def test_results_are_deterministic_under_task_retries_and_row_reordering(
    spark, many_tasks
):
    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")

    rng = random.Random(21)
    docs_df = table(
        spark, [(doc_id, generate_text(rng, "ka", 200)) for doc_id in range(60)]
    )
    operators = [
        lambda df: remove_repeated_passages(df, window=2, measure_repeats=False),
        lambda df: pack_documents(df, tokenizer_path(), end_id=1),
    ]
    for operator in operators:
        assert_same_rows(
            operator(docs_df.mapInArrow(reorder_and_fail_once, DOC_SCHEMA)),
            operator(docs_df),
        )


def test_cli_job_writes_output_and_cleans_up_checkpoints(spark, sample_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    main(
        [
            "warc_round_trip",
            f"--input={sample_dir}",
            f"--output={tmp_path}/archives",
            f"--result={tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        read_table(sample_dir, "pages")
    )
    assert any(tmp_path.glob("archives/*.warc.gz"))
    assert set(checkpoint_dir.iterdir()) == paths_before
