"""Compare each data delivery with the one that it replaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.csv_fields import canonical_record
from gazette.operators.headers import is_header, record_content
from gazette.operators.requests import SUBMISSION_ORDER
from gazette.operators.skew import (
    DeliveryLookup,
    repartition_if_needed,
    pair_with_previous,
)
from gazette.schemas import RESOURCE_KEY


def diff_redeliveries(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records kept, added and removed by each redelivery, comparing files as multisets.

    A file appears in at most two comparisons: as the new side against its predecessor and as the old side
    against its successor. Its records are tagged with both, so one scan and one aggregation cover all comparisons.
    """
    pairs = pair_with_previous(
        requests.filter("has_data"),
        RESOURCE_KEY,
        SUBMISSION_ORDER,
        "delivery_id",
        "previous_id",
    )
    successors = pairs.select(
        F.col("previous_id").alias("delivery_id"), F.col("delivery_id").alias("next_id")
    )
    adjacent_deliveries = DeliveryLookup.staged(
        pairs.join(successors, "delivery_id", "full"), "neighbours"
    )

    new_count = F.col("new")
    old_count = F.col("old")
    is_header_row = F.col("is_header")
    frequencies = (
        adjacent_deliveries.join(repartition_if_needed(records))
        .withColumn("content", record_content())
        .select(
            is_header().alias("is_header"),
            canonical_record("content").alias("content"),
            F.array(
                F.when(F.isnotnull("previous_id"), F.col("delivery_id")), "next_id"
            ).alias("comparisons"),
        )
        .select("*", F.posexplode("comparisons").alias("side", "delivery_id"))
        .filter(F.isnotnull("delivery_id"))
        .groupBy("delivery_id", "is_header", "content")
        .agg(
            F.count_if(F.col("side") == 0).alias("new"),
            F.count_if(F.col("side") == 1).alias("old"),
        )
    )
    kept_count = F.least(new_count, old_count)
    counts = {
        "kept": kept_count,
        "added": new_count - kept_count,
        "removed": old_count - kept_count,
    }
    changes = frequencies.groupBy("delivery_id").agg(
        *(
            F.sum(F.when(~is_header_row, count)).alias(name)
            for name, count in counts.items()
        ),
        F.some(is_header_row & (new_count != old_count)).alias("header_changed"),
    )
    redeliveries = adjacent_deliveries.table.filter(F.isnotnull("previous_id")).select(
        "delivery_id", "previous_id"
    )
    defaults = dict.fromkeys(counts, 0) | {"header_changed": False}
    return redeliveries.join(changes, "delivery_id", "left").fillna(defaults)
