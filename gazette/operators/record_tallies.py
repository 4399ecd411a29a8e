"""Compute partial violation counts that can be merged across batches of records, even before the header is known.

A valid header matches the declared columns, so cells can be validated against those immediately. If none are
declared, every cell is a string and cannot fail validation. The header only determines the expected field
count, so records are aggregated by field count and compared with the header in the final aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.csv_fields import split_escaped
from gazette.operators.cells import (
    explode_cells,
    fails_to_convert,
    missing_value,
    with_values,
)
from gazette.operators.headers import check_headers, is_header
from gazette.operators.skew import DeliveryLookup, repartition_if_needed

RECORD_COUNT_KEY = ["delivery_id", "is_header", "field_count"]


def aggregate_record_counts(
    records: DataFrame, schema_lookup: DeliveryLookup
) -> DataFrame:
    """Compute partial counts for a batch of records. Each header yields a row, with null ``field_count`` if invalid."""
    failed = F.col("failed")
    missing = F.col("missing")
    data_counts = (
        schema_lookup.join(repartition_if_needed(records).filter(~is_header()))
        .withColumns(
            {"columns": F.col("declared"), "fields": split_escaped("record_text")}
        )
        .withColumns({"is_header": F.lit(False), "field_count": F.array_size("fields")})
        .transform(explode_cells, keep_malformed=True)
        .transform(with_values)
        .withColumns(
            {"failed": fails_to_convert(), "missing": F.isnotnull(missing_value())}
        )
        .groupBy(*RECORD_COUNT_KEY)
        .agg(
            F.count_if(F.coalesce("position", F.lit(1)) == 1).alias("records"),
            F.min("record_no").alias("first_record"),
            F.count_if(failed).alias("failed_cells"),
            F.count_if(missing).alias("missing_cells"),
            F.min(F.when(failed | missing, F.col("record_no"))).alias(
                "first_faulty_record"
            ),
        )
    )
    width = F.when(F.size("header_faults") == 0, F.size("names"))
    headers = check_headers(schema_lookup.table, records).filter(
        F.isnotnull("header_text")
    )
    header_rows = headers.select(
        "delivery_id", F.lit(True).alias("is_header"), width.alias("field_count")
    )
    return data_counts.unionByName(header_rows, allowMissingColumns=True)


def summarize_delivery_status(partial_counts: DataFrame) -> DataFrame:
    """Merge the partial counts for each delivery. Violation counts are null without a valid header."""
    widths = partial_counts.filter("is_header").select(
        "delivery_id", F.col("field_count").alias("width")
    )
    width_matches = F.equal_null("field_count", "width")
    has_valid_header = F.isnotnull("width")
    zero = F.lit(0)
    violation_aggs = {
        "malformed_records": F.coalesce(
            F.sum(F.when(~width_matches, F.col("records"))), zero
        ),
        "failed_cells": F.coalesce(F.sum("failed_cells"), zero),
        "missing_cells": F.coalesce(F.sum("missing_cells"), zero),
        "first_bad_record": F.min(
            F.when(width_matches, F.col("first_faulty_record")).otherwise(
                F.col("first_record")
            )
        ),
    }
    return (
        partial_counts.join(widths, "delivery_id", "left")
        .groupBy("delivery_id", "width")
        .agg(
            F.coalesce(F.sum("records"), zero).alias("data_records"),
            has_valid_header.alias("header_sound"),
            *(
                F.when(has_valid_header, expr).alias(name)
                for name, expr in violation_aggs.items()
            ),
        )
        .drop("width")
    )
