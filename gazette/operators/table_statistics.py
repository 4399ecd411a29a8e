"""Statistics for the tables and workbooks generated from valid deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each kind of workbook cell to its column types.
CELL_KINDS = {
    "text_cells": ["string"],
    "number_cells": ["bigint", "double"],
    "boolean_cells": ["boolean"],
    "date_cells": ["date", "timestamp_ntz"],
}


def compute_column_statistics(layouts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Merge the summaries of written blocks into one row per column of each of the ``faultless_layouts``.

    Evaluating the result raises an error if a table's written row count differs from its delivered record count.
    """

    def nan_to_null(name: str) -> Column:
        return F.nanvl(name, F.lit(None).cast("double"))

    aggregations = {
        "filled": F.sum("filled"),
        "min_number": F.min(nan_to_null("min_number")),
        "max_number": F.max(nan_to_null("max_number")),
        "text_length": F.sum("text_length"),
        "longest_text": F.max("longest_text"),
    }
    column_stats = (
        summaries.select(
            "delivery_id",
            "n_records",
            F.posexplode(F.arrays_zip(*aggregations)).alias("index", "figures"),
        )
        .select(
            "delivery_id",
            (F.col("index") + 1).alias("position"),
            "n_records",
            "figures.*",
        )
        .groupBy("delivery_id", "position")
        .agg(
            F.sum("n_records").alias("written"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
    error_message = F.format_string(
        "The table of delivery %d does not hold all its records once.", "delivery_id"
    )
    row_count = F.when(
        F.col("written") == F.col("object_count"), F.col("written")
    ).otherwise(F.raise_error(error_message))
    columns = layouts.select("delivery_id", "object_count", F.inline("columns"))
    return columns.join(column_stats, ["delivery_id", "position"], "left").select(
        "delivery_id",
        "position",
        "column_name",
        "column_type",
        row_count.alias("row_count"),
        (F.col("object_count") - F.col("filled")).alias("null_count"),
        "min_number",
        "max_number",
        F.when(F.col("column_type") == "string", F.col("text_length")).alias(
            "text_length"
        ),
        "longest_text",
    )


def compute_workbook_statistics(
    layouts: DataFrame, summaries: DataFrame, max_rows: int
) -> DataFrame:
    """Compute each file's worksheet dimensions, non-null cell counts by kind, ``longest_text`` and row limit status."""
    non_null_count = F.col("row_count") - F.col("null_count")
    sheet_rows = F.max("row_count") + 1
    cell_counts = (
        F.sum(
            F.when(F.col("column_type").isin(types), non_null_count).otherwise(0)
        ).alias(name)
        for name, types in CELL_KINDS.items()
    )
    by_delivery = compute_column_statistics(layouts, summaries).groupBy("delivery_id")
    return by_delivery.agg(
        F.when(sheet_rows > max_rows, "too_large").otherwise("written").alias("status"),
        sheet_rows.alias("sheet_rows"),
        F.max("position").alias("sheet_columns"),
        *cell_counts,
        F.max("longest_text").alias("longest_text"),
    )
