"""Read a folder of raw CSV files with the schema of the ``csv_records`` table.

Spark's multi-line CSV mode reads each file in a single task. This reader splits files at line endings and then
merges the lines of multi-line quoted fields, so a file of any size is read in parallel.

Two stray quotes can appear to enclose most of a file, so the size of each multi-line span is computed from a prefix
sum of line lengths before any of its text is collected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.functions.csv_fields import FIELD, QUOTED_TEXT
from gazette.functions.text import matches_fully
from gazette.operators.skew import join_skewed_aggregate, with_row_number
from gazette.sources.csv_lines import read_lines
from gazette.workspace import stage

LINE_KEY = ["delivery_id", "line_no"]

# Memory limit for merging the lines of one record, and the per-line overhead on top of the text.
MAX_RECORD_BYTES = 64 << 20
_LINE_BYTES = 48

# Match a line that ends inside a quoted field, and a line prefix up to the closing quote of such a field.
OPENING_QUOTE_PATTERN = f'(?:{FIELD};)*+"{QUOTED_TEXT}'
CLOSING_QUOTE_PATTERN = f'{QUOTED_TEXT}"'


class CsvFolder(NamedTuple):
    """``csv_records`` rows, plus ``(delivery_id, file_path, record_no, rule, value)`` for each oversized record."""

    records: DataFrame
    oversized: DataFrame


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return only the records from ``scan_csv_folder``."""
    return scan_csv_folder(spark, path).records


def scan_csv_folder(spark: SparkSession, path: str) -> CsvFolder:
    """Read UTF-8 files named ``<delivery_id>.csv`` into records numbered from 0, stripping line endings and BOMs.

    Only files with a multi-line record or an oversized line are sorted and renumbered. If a span exceeds
    ``MAX_RECORD_BYTES``, each of its lines is kept as a separate record. The first has an unclosed quote, so the
    delivery is rejected. A single line over the limit is never read, and its placeholder also causes a rejection.
    """
    sized_lines = _read_numbered_lines(spark, path)
    lines = sized_lines.select(*LINE_KEY, "line")
    spans = stage(_find_multiline_spans(sized_lines), "spans")
    oversized_lines = sized_lines.withColumn("n_bytes", F.col("line_bytes") - 1).filter(
        F.col("line_bytes") > MAX_RECORD_BYTES + 1
    )
    affected_files = stage(
        spans.select("delivery_id")
        .union(oversized_lines.select("delivery_id"))
        .distinct(),
        "affected-files",
    )
    spans = stage(
        _with_span_sizes(
            spans, sized_lines.join(affected_files, "delivery_id", "left_semi")
        ),
        "sized-spans",
    )
    n_lines = F.col("last_line") - F.col("first_line") + 1
    within_limit = F.col("n_bytes") + _LINE_BYTES * n_lines <= MAX_RECORD_BYTES

    merged = stage(
        _merge_span_lines(
            lines.join(affected_files, "delivery_id"), spans.filter(within_limit)
        ),
        "joined-lines",
    )
    renumbered = with_row_number(
        merged, ["delivery_id"], ["line_no"], "place"
    ).withColumn("record_no", F.col("place") - 1)
    span_reason = F.format_string(
        "a quoted field of %d lines in a record of %d bytes", n_lines, "n_bytes"
    )
    reasons = oversized_lines.select(
        *LINE_KEY, F.format_string("a line of %d bytes", "n_bytes").alias("value")
    )
    reasons = reasons.union(
        spans.filter(~within_limit).select("delivery_id", "first_line", span_reason)
    )
    finding_columns = {
        "file_path": F.format_string("%d.csv", "delivery_id"),
        "rule": F.lit("record_too_large"),
    }
    oversized = (
        reasons.join(renumbered, LINE_KEY)
        .withColumns(finding_columns)
        .select("delivery_id", "record_no", *finding_columns, "value")
    )
    records = lines.join(affected_files, "delivery_id", "left_anti").union(
        renumbered.select("delivery_id", "record_no", "line")
    )
    return CsvFolder(_as_records(records), oversized)


def _as_records(records: DataFrame) -> DataFrame:
    # Strip the trailing carriage return as bytes, because a regex would silently repair invalid UTF-8.
    line = F.col("line")
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    text = F.when(line.endswith("\r"), stripped).otherwise(line)
    return records.select(
        "delivery_id", F.col("line_no").alias("record_no"), text.alias("record_text")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(delivery_id, line_no, line)``, counting lines within each split to avoid sorting them.

    Each row also has ``line_bytes``, its ``split`` and ``bytes_before``, the total size of the preceding splits.
    """
    lines = stage(read_lines(spark, path, MAX_RECORD_BYTES), "lines")

    def sum_preceding_splits(amount: Column) -> Column:
        return (
            F.sum(amount).over(Window.partitionBy("delivery_id").orderBy("split"))
            - amount
        )

    split_offsets = lines.groupBy("delivery_id", "split").agg(
        (sum_preceding_splits(F.count("*")) - F.min("id")).alias("shift"),
        sum_preceding_splits(F.sum("line_bytes")).alias("bytes_before"),
    )
    lines_with_offsets = lines.join(
        stage(split_offsets, "splits"), ["delivery_id", "split"]
    )
    return lines_with_offsets.withColumn("line_no", F.col("id") + F.col("shift")).drop(
        "id", "shift"
    )


def _with_span_sizes(spans: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each span's ``n_bytes``, computed as the difference of two prefix sums without reading any text."""
    split_window = Window.partitionBy("delivery_id", "split").orderBy("line_no")
    end_offset = F.col("bytes_before") + F.sum("line_bytes").over(
        split_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = lines.select(*LINE_KEY, "line_bytes", end_offset.alias("stop"))
    boundaries = spans.withColumn(
        "line_no", F.explode(F.array("first_line", "last_line"))
    ).join(offsets, LINE_KEY)
    signed_offset = F.when(F.col("line_no") == F.col("last_line"), F.col("stop") - 1)
    signed_offset = signed_offset.otherwise(F.col("line_bytes") - F.col("stop"))
    return boundaries.groupBy(*spans.columns).agg(F.sum(signed_offset).alias("n_bytes"))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return ``(delivery_id, first_line, last_line)`` for each multi-line record.

    A marker is a line whose quotes rule it out as an interior line of such a record. A span runs from a marker that
    opens a quoted field to the very next marker, if that closes it. An unclosed quote thus affects only its own line.
    """
    is_marker = F.col("line").contains('"') & ~matches_fully(
        "line", f"{QUOTED_TEXT}|{CLOSING_QUOTE_PATTERN};{OPENING_QUOTE_PATTERN}"
    )
    quote_flags = {
        "opens": matches_fully("line", OPENING_QUOTE_PATTERN),
        "closes": matches_fully("line", f"{CLOSING_QUOTE_PATTERN}(?:;{FIELD})*+\r?"),
    }
    markers = stage(
        lines.filter(is_marker)
        .withColumns(quote_flags)
        .select(*LINE_KEY, *quote_flags),
        "marks",
    )
    relevant_markers = join_skewed_aggregate(
        markers,
        markers.filter("opens").select("delivery_id").distinct(),
        ["delivery_id"],
    )
    numbered_markers = with_row_number(
        stage(relevant_markers, "relevant-marks"),
        ["delivery_id"],
        ["line_no"],
        "mark_no",
    )

    marker_no = F.col("mark_no")
    line_no = F.col("line_no")
    opening_lines = numbered_markers.filter("opens").select(
        "delivery_id", marker_no, line_no.alias("first_line")
    )
    closing_lines = numbered_markers.filter("closes").select(
        "delivery_id", (marker_no - 1).alias("mark_no"), line_no.alias("last_line")
    )
    candidates = stage(
        opening_lines.join(closing_lines, ["delivery_id", "mark_no"]), "candidates"
    )

    # A line that matches both patterns closes a field if one is open and opens one otherwise,
    # so keep every other candidate in a consecutive run.
    runs = with_row_number(
        candidates, ["delivery_id"], ["mark_no"], "place"
    ).withColumn("run", marker_no - F.col("place"))
    run_starts = runs.groupBy("delivery_id", "run").agg(F.min("mark_no").alias("start"))
    spans = join_skewed_aggregate(runs, run_starts, ["delivery_id", "run"]).filter(
        (marker_no - F.col("start")) % 2 == 0
    )
    return spans.select("delivery_id", "first_line", "last_line")


def _merge_span_lines(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge the lines of each span into its first line, leaving all other lines unchanged."""
    span_lines = spans.withColumn(
        "line_no", F.explode(F.sequence("first_line", "last_line"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    merged = (
        lines.join(span_lines, LINE_KEY)
        .groupBy("delivery_id", "first_line")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return lines.join(span_lines, LINE_KEY, "left_anti").union(merged)
