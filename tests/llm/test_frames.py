"""Test the DataFrame helpers shared by all corpus operators."""

from gazette.llm.frames import rebalance_partitions, scratch_space
from gazette.workspace import temporary_staging


def test_batch_size_and_shuffle_cleanup_settings_are_restored_on_exit(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with temporary_staging(session), scratch_space(session) as scratch:
        assert (
            scratch.stage(
                rebalance_partitions(session.range(5), "id"), "numbers"
            ).count()
            == 5
        )
        assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "2m"
    assert session.conf.getAll == original_conf
