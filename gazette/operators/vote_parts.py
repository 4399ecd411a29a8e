"""Split vote files into parts so that row size does not grow with file size.

Counting circle results make up nearly all of a file, and no rule compares circles across votes. Each vote is
therefore summarized without a shuffle, and file-level checks read only the array of these summaries, the file's
``outline``. The votes of a large file can then stay in separate rows and be validated by parallel tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import has_duplicates
from gazette.sources.vote_files import (
    NAMESPACES,
    read_vote_documents,
    stream_vote_documents,
)
from gazette.workspace import stage

# NUL is illegal in XML, so it is a safe delimiter when joining values to validate with a single regex.
SEPARATOR = "\0"
_PADDING_PATTERN = rf"(?<![^{SEPARATOR}]) | (?![^ {SEPARATOR}])|[\t\r\n]"


def split_vote_files(
    files: DataFrame,
    *,
    with_results: bool = True,
    namespaces: dict[str, str] = NAMESPACES,
) -> DataFrame:
    """Split each file into parts holding its header, a slice of its ``entries`` and the offset ``entries_before``.

    The first part also holds the ``outline`` of the whole file. A file passed inline as ``file_text`` is already one
    row and stays a single part. A file stored at ``file_uri`` is streamed and, if large, yields one part per vote.
    Either way the file is parsed once. A file that is corrupt anywhere yields a single part without entries.
    """
    if "file_uri" not in files.columns:
        return _as_single_part(
            read_vote_documents(files, with_results=with_results, namespaces=namespaces)
        )
    chunks = stage(
        stream_vote_documents(files, with_results=with_results, namespaces=namespaces),
        "vote-pieces",
    )
    last_chunks = chunks.filter("is_last").drop("is_last")
    is_multipart = F.col("has_root") & (F.col("entries_before") > 0)
    headers = last_chunks.filter(is_multipart).drop("entries_before", "entries")
    parts = chunks.filter("NOT is_last AND size(entries) > 0").select(
        "file_id", "entries_before", "entries"
    )
    parts_with_outline = parts.join(
        _build_outlines(parts), ["file_id", "entries_before"], "left"
    )
    return _as_single_part(last_chunks.filter(~is_multipart)).unionByName(
        parts_with_outline.join(headers, "file_id")
    )


def is_first_part() -> Column:
    return F.col("entries_before") == 0


def has_padding(ids: Column) -> Column:
    """Return whether whitespace normalization would change any id in the array."""
    return F.array_join(ids, SEPARATOR).rlike(_PADDING_PATTERN)


def _as_single_part(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {
            "entries_before": F.lit(0),
            "outline": F.transform("entries", _summarize_entry),
        }
    )


def _build_outlines(parts: DataFrame) -> DataFrame:
    """Build each file's outline, keyed by its first part. Only the summaries are shuffled."""
    summaries = F.struct(
        "entries_before", F.transform("entries", _summarize_entry).alias("outline")
    )
    sorted_summaries = F.flatten(F.sort_array(F.collect_list(summaries))["outline"])
    return parts.groupBy("file_id").agg(
        F.min("entries_before").alias("entries_before"),
        sorted_summaries.alias("outline"),
    )


def _summarize_entry(entry: Column) -> Column:
    """Replace an entry's circles with the summary fields needed by the file-level checks."""
    circles = entry["circles"]
    ids = entry["untrimmed_circle_ids"]
    occurrences = F.concat(circles["description_count"], circles["result_count"])
    return (
        entry.dropFields("circles", "untrimmed_circle_ids")
        .withField("circle_count", F.size(circles))
        .withField("has_repeated_circle", has_duplicates(ids))
        .withField("has_padded_circle", has_padding(ids))
        .withField("has_odd_circle", F.size(F.array_remove(occurrences, 1)) > 0)
    )
