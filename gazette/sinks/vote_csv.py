"""Write vote results in the portal's CSV format: one sorted file per sender and polling day."""

from collections.abc import Collection, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.files import Folder
from gazette.functions.csv_fields import join_record, quote_if_needed
from gazette.functions.values import to_local_timestamp
from gazette.operators import skew
from gazette.operators.headers import HEADER_RECORD
from gazette.operators.vote_conversion import POLLING_DAY_KEY
from gazette.schemas import VOTE_RESULT
from gazette.sinks.named_files import fragment_space, write_groups
from gazette.sinks.table_files import BLOCK_REPORT, TableFiles
from gazette.workspace import stage

FILE_PREFIX = "abstimmungsresultate_"
RECORD_ORDER = ["geschaeft_id", "gemeinde_bfs_nr"]
ALL_COLUMNS = tuple(VOTE_RESULT)

# Timestamps are formatted with this fixed offset (no daylight saving time), and percentages without trailing zeros.
UTC_OFFSET = "+01:00"
PERCENTAGE_FORMAT = "0.################"


def _format_field(name: str) -> Column:
    value = F.col(name)
    match VOTE_RESULT[name]:
        case "string":
            return quote_if_needed(value)
        case "timestamp":
            return F.concat(
                F.translate(
                    to_local_timestamp(value, UTC_OFFSET).cast("string"), " ", "T"
                ),
                F.lit(UTC_OFFSET),
            )
        case "decimal(5,2)":
            return F.call_function("format_number", value, F.lit(PERCENTAGE_FORMAT))
        case _:
            return value.cast("string")


def _with_record_text(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return results_df.withColumn(
        "record_text", join_record([_format_field(name) for name in columns])
    )


def _file_base_name() -> Column:
    return F.concat(F.lit(FILE_PREFIX), F.col("abstimmungstag").cast("string"))


def _number_records(df: DataFrame, max_day_rows: int) -> DataFrame:
    return stage(
        skew.with_row_number(
            df, POLLING_DAY_KEY, RECORD_ORDER, "record_no", max_day_rows
        ),
        "vote-records",
    )


def _assign_blocks(df: DataFrame, max_day_rows: int) -> DataFrame:
    """Add the ``block`` and ``is_sole`` columns. Requires ``record_no`` if any day is too large for one task."""
    if max_day_rows <= skew.TASK_ROWS:
        return df.withColumns({"block": F.lit(0), "is_sole": F.lit(True)})
    blocks_df = df.withColumn(
        "block", F.floor((F.col("record_no") - 1) / skew.TASK_ROWS)
    )
    return skew.join_skewed_aggregate(
        blocks_df,
        blocks_df.groupBy(*POLLING_DAY_KEY).agg((F.max("block") == 0).alias("is_sole")),
        POLLING_DAY_KEY,
    )


def _write_blocks(
    blocks_df: DataFrame,
    output_dir: str,
    columns: Sequence[str],
    formats: Collection[str],
) -> None:
    typed_columns = [] if set(formats) == {"csv"} else list(columns)
    block_key = [
        F.concat_ws("/", "sender_id", _file_base_name()).alias("stem"),
        "block",
        "is_sole",
    ]
    sorted_df = (
        blocks_df.repartition(*POLLING_DAY_KEY, "block")
        .sortWithinPartitions(*POLLING_DAY_KEY, "block", *RECORD_ORDER)
        .select(*block_key, "record_text", *typed_columns)
    )
    with fragment_space(blocks_df.sparkSession) as fragments:
        table_files = TableFiles(
            Folder.at(blocks_df.sparkSession, output_dir), fragments
        )

        def write_block(key: dict, batches: Iterator[pa.RecordBatch]) -> dict:
            file_names = [f"{key['stem']}.{file_format}" for file_format in formats]
            first_batch = next(batches)
            schema = first_batch.select(typed_columns).schema
            with table_files.block_writer(
                file_names, key["block"], key["is_sole"], ";".join(columns), schema
            ) as append:
                for batch in chain([first_batch], batches):
                    append(batch["record_text"], batch.select(typed_columns))
            return {"unjoined": table_files.unjoined(file_names, key["is_sole"])}

        table_files.join_blocks(
            write_groups(
                sorted_df, ["stem", "block", "is_sole"], write_block, BLOCK_REPORT
            )
        )


def write_vote_files(
    results_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = ALL_COLUMNS,
    formats: Collection[str] = ("csv",),
) -> None:
    """Write ``<sender_id>/abstimmungsresultate_<day>.<format>``, overwriting only the files covered by the input.

    The input must not contain duplicates. It is shuffled once, unless a day has to be split across multiple tasks.
    """
    records_df = _with_record_text(results_df.select("sender_id", *columns), columns)
    if (
        max_day_rows := skew.max_group_size(results_df, POLLING_DAY_KEY)
    ) > skew.TASK_ROWS:
        records_df = _number_records(records_df, max_day_rows)
    _write_blocks(
        _assign_blocks(records_df, max_day_rows), output_dir, columns, formats
    )


def export_archive(archive_df: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate the archive, write it as CSV files, and return all written records.

    The result has the columns ``(sender_id, file_name, record_no, record_text)``, where record 0 is the header.
    """
    max_day_rows = skew.max_group_size(archive_df, POLLING_DAY_KEY)
    # When every day fits in one task, deduplication and row numbering reuse this shuffle.
    partitioned_df = archive_df.repartition(
        *POLLING_DAY_KEY, *(RECORD_ORDER if max_day_rows > skew.TASK_ROWS else [])
    )
    formatted_df = _with_record_text(partitioned_df, ALL_COLUMNS).select(
        *POLLING_DAY_KEY, *RECORD_ORDER, "record_text"
    )
    records_df = _number_records(formatted_df.distinct(), max_day_rows)
    _write_blocks(
        _assign_blocks(records_df, max_day_rows), output_dir, ALL_COLUMNS, ["csv"]
    )

    header_columns = {
        "record_no": F.lit(HEADER_RECORD),
        "record_text": F.lit(";".join(ALL_COLUMNS)),
    }
    headers_df = records_df.filter(F.col("record_no") == 1).withColumns(header_columns)
    file_name = F.concat(_file_base_name(), F.lit(".csv")).alias("file_name")
    return records_df.union(headers_df).select(
        "sender_id", file_name, "record_no", "record_text"
    )
