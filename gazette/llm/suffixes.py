"""Suffix-array deduplication using a depth-limited radix sort.

To find repeated strings of ``threshold`` bytes, the corpus's suffixes only need to be sorted to that depth. They are
sorted one digit at a time, most significant first, and suffixes in singleton buckets are pruned. The groups that are
still tied at the threshold are exactly the repeated windows.

The leading digit partitions the suffixes across the cluster. Partitioning by their first bytes would send adjacent
suffixes to different buckets, each with a copy of its window. Instead, the leading digit is the hash of an anchor
within the window, which a whole run of adjacent suffixes shares. Runs are counted first, and text snippets are only
fetched for runs in non-singleton buckets. Identical snippets are merged into one weighted row. All remaining digits
are the raw bytes. Runs of periodic text are sorted locally first, so each of their windows is shuffled only once.

A skewed bucket can be too large for one task, for example when a common passage appears in many contexts. Its
snippets are then recursively repartitioned by a longer anchor, up to the full window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import or_empty
from gazette.llm.arrays import (
    expand_ranges,
    merge_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
)
from gazette.llm.frames import (
    ScratchSpace,
    with_struct_fields,
    text_digest,
    rebalance_partitions,
    scratch_space,
    estimate_num_tasks,
    merge_spans,
    unique_column_name,
)
from gazette.llm.radix import leading_digits, sort_suffixes
from gazette.llm.words import blocks, byte_lengths
from gazette.workspace import write_with_metrics

# Maximum number of suffixes in a bucket sorted by one task, and the approximate total per task.
SUFFIXES_PER_BUCKET = 1_000_000

# Small buckets are sorted together in batches of up to this many suffixes.
_SORT_BATCH_SIZE = 1 << 16

# Periodic text has the same leading digit throughout, so its runs are capped at roughly this length.
_MAX_RUN_LENGTH = 2_048

_RANGES_SCHEMA = "key binary, start long, stop long"
_RUNS_SCHEMA = f"{_RANGES_SCHEMA}, digit long, weight long"


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = 400, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every sequence of ``threshold`` consecutive bytes that occurs more than once in the corpus.

    Texts are treated as UTF-8. Occurrences may overlap or be in the same text, but never span two texts. Duplicates
    are detected on the original input, and all occurrences are removed. Every row of ``docs`` is returned, with these
    columns added or replaced:

    - ``n_bytes``, ``n_removed`` and ``removed_spans``, the maximal half-open ranges of removed bytes.
    - ``kept_bytes``: the exact remaining bytes.
    - ``text``: the remaining bytes, excluding partial characters left at span boundaries.

    A null text stays null and has no bytes. Only ``text`` is read, so ids may be null or duplicated. A duplicate
    row counts as another occurrence of its text, and empty input produces empty output.
    """
    if threshold < 1:
        raise ValueError("The threshold needs at least one byte.")
    docs = rebalance_partitions(docs, "text")
    content = F.coalesce("text", F.lit("")).cast("binary")
    join_key = text_digest(content)
    texts = docs.filter(F.length(content) >= threshold)
    texts = texts.select(
        join_key.alias("key"),
        F.lit(1).cast("long").alias("weight"),
        content.alias("content"),
    )
    with scratch_space(docs.sparkSession) as scratch:
        start_ranges = _SuffixSorter(threshold, bucket_suffixes, scratch).repeated(
            texts, ceil(threshold / 4)
        )
        repeated_spans = merge_spans(
            start_ranges.withColumn("stop", F.col("stop") + threshold - 1), "key"
        )
        matches = scratch.keep(repeated_spans, "repeated-bytes")

    match_col = unique_column_name(docs)
    joined = docs.join(
        matches.select(F.struct("*").alias(match_col)),
        join_key == F.col(match_col)["key"],
        "left",
    )
    spans = or_empty(F.col(match_col)["spans"])
    cleaned_text = F.make_valid_utf8(
        _remove_spans(content, spans, whole_characters=True)
    )
    columns = {
        "n_bytes": F.length(content).cast("long"),
        "n_removed": F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
        ),
        "removed_spans": spans,
        "kept_bytes": F.when(F.isnull(match_col), content).otherwise(
            _remove_spans(content, spans).cast("binary")
        ),
        "text": F.when(F.isnull(match_col), F.col("text")).otherwise(cleaned_text),
    }
    return with_struct_fields(
        joined, F.struct(*(col.alias(name) for name, col in columns.items()))
    ).drop(match_col)


@dataclass(frozen=True)
class _SuffixSorter:
    depth: int
    bucket_suffixes: int
    scratch: ScratchSpace

    def repeated(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return ``key, start, stop`` ranges of suffixes whose first ``depth`` bytes match another suffix.

        ``texts`` must have ``content`` of at least ``depth`` bytes, its digest as ``key``, and the number of
        occurrences the row represents as ``weight``.
        """
        runs = self.scratch.stage(
            texts.mapInArrow(
                partial(_split_into_runs, self.depth, anchor_bytes), _RUNS_SCHEMA
            ),
            "runs",
        )
        raw_snippets = self.scratch.stage(
            self._snippets(texts, runs.filter(F.isnotnull("digit"))), "snippets"
        )
        deduplicated = raw_snippets.groupBy("digit", "key", "content").agg(
            F.sum("weight").alias("weight")
        )
        n_suffixes = F.sum(F.length("content") - self.depth + 1)
        snippets, total_suffixes = write_with_metrics(
            self.scratch.stage,
            deduplicated,
            "distinct-snippets",
            F.zeroifnull(n_suffixes),
        )

        bucket_sizes = snippets.groupBy("digit").agg(n_suffixes.alias("size"))
        skewed_buckets = bucket_sizes.filter(
            (F.col("size") > self.bucket_suffixes) & F.lit(anchor_bytes < self.depth)
        )
        skewed_buckets = self.scratch.stage(skewed_buckets, "crowded-buckets")
        matches = self._sorted(
            snippets.join(skewed_buckets, "digit", "left_anti"), total_suffixes
        )
        if not skewed_buckets.isEmpty():
            next_anchor_bytes = ceil((anchor_bytes + self.depth) / 2)
            matches = matches.union(
                self.repeated(
                    snippets.join(skewed_buckets, "digit", "left_semi").drop("digit"),
                    next_anchor_bytes,
                )
            )

        matches = self.scratch.stage(merge_spans(matches, "key"), "groups")
        snippet_spans = (
            raw_snippets.select("key", "origin", "offset")
            .distinct()
            .join(matches, "key")
            .select("*", F.inline("spans"))
        )
        source_spans = snippet_spans.select(
            "origin", F.col("offset") + F.col("start"), F.col("offset") + F.col("stop")
        )
        return (
            runs.filter(F.isnull("digit"))
            .select("key", "start", "stop")
            .union(source_spans)
        )

    def _snippets(self, texts: DataFrame, runs: DataFrame) -> DataFrame:
        """Run the first radix pass: extract the text and source position of each run in a non-singleton bucket."""
        shared_digits = (
            runs.groupBy("digit")
            .agg(F.sum("weight").alias("weight"))
            .filter("weight > 1")
        )
        candidate_runs = runs.join(
            self.scratch.stage(shared_digits.select("digit"), "shared-digits"),
            "digit",
            "left_semi",
        )
        runs_by_key = candidate_runs.groupBy("key").agg(
            F.collect_set(F.struct("digit", "start", "stop")).alias("runs")
        )
        snippet = F.substring(
            "content",
            F.col("start") + 1,
            F.col("stop") - F.col("start") + self.depth - 1,
        )
        return (
            texts.join(self.scratch.stage(runs_by_key, "undecided-runs"), "key")
            .select("key", "weight", "content", F.inline("runs"))
            .select("key", "start", "digit", "weight", snippet)
            .toDF("origin", "offset", "digit", "weight", "content")
            .withColumn("key", text_digest("content"))
        )

    def _sorted(self, snippets: DataFrame, n_suffixes: int) -> DataFrame:
        """Run the remaining radix passes, sharding by digit so that each task sorts complete buckets."""
        n_shards = n_suffixes // self.bucket_suffixes + 1
        depth = self.depth
        sharded = snippets.withColumn(
            "share", F.pmod(F.xxhash64("digit"), F.lit(n_shards))
        )
        by_shard = sharded.repartition(
            estimate_num_tasks(snippets, n_shards, 2), "share"
        ).groupBy("share")
        return by_shard.applyInArrow(
            lambda shard: _sort_buckets(depth, shard), _RANGES_SCHEMA
        )


def _split_into_runs(
    depth: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs of distinct suffixes sharing a leading digit. A null digit marks repeats within a run."""
    for batch in blocks(batches, "content"):
        data, text_offsets = b"".join(batch["content"].to_pylist()), lengths_to_offsets(
            byte_lengths(batch["content"])
        )
        rows, starts, sizes, digits, n_anchors = _find_runs(
            data, text_offsets, depth, anchor_bytes
        )

        def build_run_batch(
            runs: np.ndarray, rel_starts: np.ndarray | int, rel_stops: np.ndarray
        ) -> pa.RecordBatch:
            key, weight = (batch[name].take(rows[runs]) for name in ("key", "weight"))
            ranges = {
                "key": key,
                "start": starts[runs] + rel_starts,
                "stop": starts[runs] + rel_stops,
            }
            return pa.record_batch(ranges | {"digit": digits[runs], "weight": weight})

        aperiodic, periodic = np.flatnonzero(n_anchors == 1), np.flatnonzero(
            n_anchors > 1
        )
        yield build_run_batch(aperiodic, 0, sizes[aperiodic])
        for runs in (
            periodic[chunk] for chunk in portions(sizes[periodic], _SORT_BATCH_SIZE)
        ):
            extents = zip(text_offsets[rows[runs]] + starts[runs], sizes[runs])
            group_ids = _assign_suffix_groups(
                [data[start : start + size + depth - 1] for start, size in extents],
                runs,
                depth,
            )
            _, first_indices, counts = np.unique(
                group_ids, return_index=True, return_counts=True
            )
            run_indices, *ranges = _mask_to_ranges(
                first_indices[group_ids] == np.arange(len(group_ids)), sizes[runs]
            )
            yield build_run_batch(runs[run_indices], *ranges)
            run_indices, *ranges = _mask_to_ranges(counts[group_ids] > 1, sizes[runs])
            yield build_run_batch(runs[run_indices], *ranges).set_column(
                3, "digit", pa.nulls(len(run_indices), pa.int64())
            )


def _find_runs(
    data: bytes, text_offsets: np.ndarray, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs in concatenated texts. Return each run's text index, start in that text, size, digit and anchor count."""
    (digit_starts, digits), ends = (
        leading_digits(data, depth, anchor_bytes),
        text_offsets[1:] - depth + 1,
    )
    boundaries = np.unique(np.concatenate([digit_starts, text_offsets[:-1], ends]))
    rows = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < ends[rows]
    rows = rows[in_bounds]
    sizes = np.diff(boundaries)[in_bounds]
    boundaries = boundaries[:-1][in_bounds]
    starts = boundaries - text_offsets[rows]
    digits = digits[np.searchsorted(digit_starts, boundaries, "right") - 1]
    run_starts = np.flatnonzero(
        np.append(True, np.diff([rows, digits, starts // _MAX_RUN_LENGTH]).any(axis=0))
    )
    return (
        rows[run_starts],
        starts[run_starts],
        np.add.reduceat(sizes, run_starts),
        digits[run_starts],
        np.diff(run_starts, append=len(rows)),
    )


def _sort_buckets(depth: int, snippets: pa.Table) -> pa.Table:
    """Sort suffixes by their first ``depth`` bytes and return the ranges of those whose group weight exceeds one."""
    snippets, results = snippets.sort_by("digit"), []
    bounds = np.append(
        np.unique(snippets["digit"].to_numpy(), return_index=True)[1], len(snippets)
    )
    for chunk in portions(
        np.diff(
            lengths_to_offsets(byte_lengths(snippets["content"]) - depth + 1)[bounds]
        ),
        _SORT_BATCH_SIZE,
    ):
        batch = snippets[bounds[chunk.start] : bounds[chunk.stop]]
        sizes = byte_lengths(batch["content"]) - depth + 1
        group_ids = _assign_suffix_groups(
            batch["content"].to_pylist(), batch["digit"].to_numpy(), depth
        )
        group_weights = np.bincount(
            group_ids, np.repeat(batch["weight"].to_numpy(), sizes)
        )
        rows, starts, stops = _mask_to_ranges(group_weights[group_ids] > 1, sizes)
        results.append(
            pa.table({"key": batch["key"].take(rows), "start": starts, "stop": stops})
        )
    return pa.concat_tables(results)


def _assign_suffix_groups(
    snippets: list[bytes], buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the snippets' suffixes and return a group id for each. Snippets must already be grouped by bucket."""
    sizes = np.fromiter(map(len, snippets), np.int64) - depth + 1
    starts = expand_ranges(lengths_to_offsets(sizes + depth - 1)[:-1], sizes)
    buckets = np.repeat(buckets, sizes)
    order, is_group_start = sort_suffixes(
        b"".join(snippets), starts, np.append(True, buckets[1:] != buckets[:-1]), depth
    )
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids


def _mask_to_ranges(
    mask: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a suffix mask over consecutive runs of the given sizes to maximal ranges: run index, start and stop."""
    # Pad each run with one slot so that its ranges are not merged with those of the next run.
    run_offsets = lengths_to_offsets(sizes + 1)
    positions = np.flatnonzero(mask) + lengths_to_segment_ids(sizes)[mask]
    starts, stops = merge_ranges(positions, positions + 1)
    run_indices = np.searchsorted(run_offsets, starts, "right") - 1
    return (
        run_indices,
        starts - run_offsets[run_indices],
        stops - run_offsets[run_indices],
    )


def _remove_spans(
    content: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside the spans, cast to strings so Spark concatenates them in one step without decoding."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(content).cast("long"))

    def extract_segments(data: Column) -> Column:
        def slice_segment(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, 1)
                stop = _align_to_char_boundary(data, stop, -1)
            return F.substring(data, start + 1, stop - start).cast("string")

        return F.zip_with(starts, stops, slice_segment)

    # A column referenced inside a lambda is copied for each element. Pass it as a lambda argument to copy it only once.
    return F.array_join(F.transform(F.array(content), extract_segments)[0], "")


def _align_to_char_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Return the nearest character boundary in ``direction``. A UTF-8 character has up to three continuation bytes."""
    boundary = offset + 3 * direction
    for position in (offset + distance * direction for distance in (2, 1, 0)):
        is_continuation = F.substring(content, position + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(position)
    return boundary
