"""Measure a job's shuffle writes and generate synthetic records large enough to dominate that metric."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.support import builders as build
from tests.support.compare import to_sorted_tuples

# Approximate size of one large file's records, both raw and when shuffled.
FILE_BYTES = 4_000_000

# Simulate large tables: disable automatic broadcast joins and give scans enough partitions to use all cores.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "65536",
}


def make_incompressible_records(delivery_id: int, *extra_lines: str) -> list[dict]:
    """Build one file's records: 1,000 valid rows of incompressible text, followed by ``extra_lines``."""
    rng = random.Random(delivery_id)
    lines = (
        f"{record_id};{rng.randbytes(FILE_BYTES // 2_000).hex()}"
        for record_id in range(1_000)
    )
    return build.records(delivery_id, "id;name", *lines, *extra_lines)


def run_and_measure_shuffle(
    spark: SparkSession, job: Callable[..., DataFrame], *args
) -> tuple[list[tuple], int]:
    """Run a job and return its sorted rows and the total shuffle bytes written across all stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_shuffle_write_bytes()
    return (
        to_sorted_tuples(job(spark, *args)),
        get_shuffle_write_bytes() - baseline_bytes,
    )
