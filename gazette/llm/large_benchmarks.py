"""Join-based Wu-Manber search for benchmarks that are too large to broadcast.

Tasks receive only the shift tables and a Bloom filter of non-empty buckets, both bounded in size. The corpus is
scanned once. Candidate positions that pass both filters are joined to the buckets and verified by comparing words.
As the tables saturate, more candidates reach the join, but the result does not change.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import or_empty
from gazette.llm.arrays import expand_ranges, group_indices_by_label, lengths_to_offsets
from gazette.llm.frames import ScratchSpace, merge_spans
from gazette.llm.words import blocks, hash_words, split_terms
from gazette.llm.wu_manber import ShiftTable, get_scan_lengths, get_pattern_windows

# Each shift table is capped at 16 MB and the Bloom filter bitmap at 64 MB. Both are merged in slices.
_TABLE_BITS, _BITMAP_BITS = 24, 29
_SLICE_SIZE = 1 << 20

# Keep blocks small: windows materialized as strings are many times larger than the source text.
_BLOCK_BYTES = 1 << 20

_PATTERNS_SCHEMA = (
    "item_id string, scanned long, length long, bucket long, head string, words string"
)
_SCANNED_SCHEMA = "text_key binary, n_words long, unskipped array<struct<start long, bucket long, head string, words string>>"


def search_by_join(
    texts: DataFrame, items: DataFrame, window: int, scratch: ScratchSpace
) -> DataFrame:
    """Search ``texts`` (``text_key, text``) for items and return ``text_key, n_words, hit_spans, item_ids`` per key."""
    patterns = scratch.stage(
        items.mapInArrow(partial(_list_patterns, window), _PATTERNS_SCHEMA), "patterns"
    )
    pattern_counts = dict(sorted(patterns.groupBy("scanned").count().collect()))
    prefilter = _Sieve(window, pattern_counts).filled_from(items)
    scanned = scratch.stage(
        texts.mapInArrow(prefilter.scan, _SCANNED_SCHEMA), "unskipped"
    )

    candidates = (
        scanned.select("text_key", F.inline("unskipped"))
        .withColumnRenamed("words", "following")
        .distinct()
    )
    buckets = scratch.stage(patterns.drop("item_id", "scanned").distinct(), "buckets")
    occurrences = candidates.join(buckets, ["bucket", "head"]).filter(
        F.startswith("following", "words")
    )
    occurrences = scratch.stage(
        occurrences.select("text_key", "start", "length", "words"), "occurrences"
    )

    spans = merge_spans(
        occurrences.withColumn("stop", F.col("start") + F.col("length")), "text_key"
    )
    items_by_text = (
        occurrences.select("text_key", "words")
        .distinct()
        .join(patterns, "words")
        .groupBy("text_key")
    )
    hits = spans.join(
        items_by_text.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "text_key",
    )
    results = (
        scanned.select("text_key", "n_words").distinct().join(hits, "text_key", "left")
    )
    return results.withColumns(
        {"hit_spans": or_empty("spans"), "item_ids": or_empty("item_ids")}
    ).drop("spans")


def _join_word_ranges(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each word range with spaces, adding a trailing space so that prefixes match only at word boundaries."""
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), words.take(expand_ranges(starts, lengths))
    )
    return pc.binary_join_element_wise(pc.binary_join(word_lists, " "), "", " ")


def _list_patterns(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", _BLOCK_BYTES):
        words, word_counts = split_terms(batch["text"])
        hashes, (rows, starts, lengths) = hash_words(words), get_pattern_windows(
            word_counts, window
        )
        scan_lengths = get_scan_lengths(lengths, window)
        for length, indices in group_indices_by_label(scan_lengths):
            patterns = {
                "item_id": batch["item_id"].take(rows[indices]),
                "scanned": scan_lengths[indices],
                "length": lengths[indices],
                "bucket": ShiftTable(length, 1).bucket_keys(hashes, starts[indices]),
                "head": _join_word_ranges(
                    words, starts[indices], scan_lengths[indices]
                ),
                "words": _join_word_ranges(words, starts[indices], lengths[indices]),
            }
            yield pa.record_batch(patterns)


class _Sieve:
    """Match prefilter: a shift table per scan length, sized by pattern count, and a two-hash bucket Bloom filter."""

    def __init__(self, window: int, pattern_counts: dict[int, int]):
        self._window, self._sizes = window, pattern_counts
        self._tables = {
            length: ShiftTable(length, count, _TABLE_BITS)
            for length, count in pattern_counts.items()
        }
        self._bitmap = np.zeros(
            1 << min(sum(pattern_counts.values()).bit_length() + 6, _BITMAP_BITS) - 3,
            np.uint8,
        )

    def filled_from(self, items: DataFrame) -> "_Sieve":
        """Populate this prefilter by merging per-partition filters slice by slice and collecting only the result."""
        ddl = "array long, offset long, content binary"
        slices = items.mapInArrow(partial(self._fill, self._window, self._sizes), ddl)
        slices = slices.repartition("array", "offset").sortWithinPartitions(
            "array", "offset"
        )
        for array_id, offset, content in slices.mapInArrow(
            partial(self._merge, self._types()), ddl
        ).collect():
            self._arrays()[array_id][offset : offset + _SLICE_SIZE] = np.frombuffer(
                content, self._types()[array_id]
            )
        return self

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's candidate match positions, with their bucket keys and the words starting there."""
        for batch in blocks(batches, "text", _BLOCK_BYTES):
            words, word_counts = split_terms(batch["text"])
            hashes, row_offsets = np.append(hash_words(words), 0), lengths_to_offsets(
                word_counts
            )
            candidates = np.hstack(
                [
                    np.empty((3, 0), np.int64),
                    *(self._passing(length, hashes) for length in self._tables),
                ]
            )
            candidates = candidates[:, np.argsort(candidates[0])]
            rows = np.searchsorted(row_offsets, candidates[0], "right") - 1
            in_bounds = candidates[0] + candidates[1] <= row_offsets[rows + 1]
            (starts, scan_lengths, buckets), rows = (
                candidates[:, in_bounds],
                rows[in_bounds],
            )
            window_texts = _join_word_ranges(
                words, starts, np.minimum(row_offsets[rows + 1] - starts, self._window)
            )
            fields = [
                starts - row_offsets[rows],
                buckets,
                _join_word_ranges(words, starts, scan_lengths),
                window_texts,
            ]
            candidate_structs = pa.StructArray.from_arrays(
                fields, ["start", "bucket", "head", "words"]
            )
            list_offsets = pa.array(
                lengths_to_offsets(np.bincount(rows, minlength=len(batch))), pa.int32()
            )
            columns = [
                batch["text_key"],
                word_counts,
                pa.ListArray.from_arrays(list_offsets, candidate_structs),
            ]
            yield pa.record_batch(columns, ["text_key", "n_words", "unskipped"])

    def _passing(self, length: int, hashes: np.ndarray) -> np.ndarray:
        starts = self._tables[length].unskippable(hashes)
        buckets = self._tables[length].bucket_keys(hashes, starts)
        offsets, masks = self._bits(buckets)
        return np.stack([starts, np.full_like(starts, length), buckets])[
            :, (self._bitmap[offsets] & masks).all(axis=0)
        ]

    def _bits(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = np.stack([buckets, buckets >> 32]) & 8 * len(self._bitmap) - 1
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)

    def _arrays(self) -> list[np.ndarray]:
        return [self._bitmap, *(table.shifts for table in self._tables.values())]

    def _types(self) -> list[np.dtype]:
        return [array.dtype for array in self._arrays()]

    @classmethod
    def _fill(
        cls,
        window: int,
        pattern_counts: dict[int, int],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefilter = cls(window, pattern_counts)
        for batch in blocks(batches, "text"):
            words, word_counts = split_terms(batch["text"])
            hashes, (_, starts, lengths) = hash_words(words), get_pattern_windows(
                word_counts, window
            )
            for length, indices in group_indices_by_label(
                get_scan_lengths(lengths, window)
            ):
                prefilter._tables[length].add(hashes, starts[indices])
                np.bitwise_or.at(
                    prefilter._bitmap,
                    *prefilter._bits(
                        prefilter._tables[length].bucket_keys(hashes, starts[indices])
                    )
                )
        for array_id, array in enumerate(prefilter._arrays()):
            for offset in range(0, len(array), _SLICE_SIZE):
                yield _slice_to_batch(
                    array_id, offset, array[offset : offset + _SLICE_SIZE]
                )

    @staticmethod
    def _merge(
        dtypes: list[np.dtype], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (array_id, offset), slices in groupby(rows, itemgetter("array", "offset")):
            contents = (
                np.frombuffer(row["content"], dtypes[array_id]) for row in slices
            )
            yield _slice_to_batch(
                array_id,
                offset,
                reduce(np.minimum if array_id else np.bitwise_or, contents),
            )


def _slice_to_batch(array_id: int, offset: int, content: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"array": [array_id], "offset": [offset], "content": [content.tobytes()]}
    )
