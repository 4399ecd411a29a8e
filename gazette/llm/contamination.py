"""Detect benchmark contamination in documents with a word-level Wu-Manber search.

The search index is broadcast, so documents are scanned once without a shuffle. If the benchmark is too
large to broadcast, its buckets stay distributed; see ``gazette.llm.large_benchmarks``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.llm.arrays import (
    factorize,
    expand_ranges,
    group_indices_by_label,
    merge_ranges,
    lengths_to_offsets,
    portions,
    span_lists,
)
from gazette.llm.frames import (
    with_struct_fields,
    text_digest,
    left_join_as_struct,
    restore_columns,
    rebalance_partitions,
    scratch_space,
    stash_columns,
)
from gazette.llm.large_benchmarks import search_by_join
from gazette.llm.words import (
    BLOCK_BYTES,
    SPANS_TYPE,
    byte_lengths,
    hash_pairs,
    split_terms,
)
from gazette.llm.wu_manber import PatternSet, get_scan_lengths, get_pattern_windows

# Maximum size of benchmark text to broadcast. The search index is about twelve times as large as the text.
MAX_BROADCAST_BYTES = 8 << 20

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_words_per_hit: int = 20,
    sent_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag each word covered by a match of ``window`` consecutive words from a benchmark item.

    A shorter item is treated as one window. Returns every row of ``docs`` with these columns added or
    replaced: ``n_words``, ``n_hit``, ``hit_spans`` (half-open word ranges), ``item_ids`` (distinct, sorted as
    strings) and ``contaminated``, true if there are hits and they cover at least ``1 / max_words_per_hit`` of the words.

    Null or wordless text never matches, on either side. Rows of ``docs`` are evaluated independently, regardless
    of id. Items with the same id count once, and an item with a null id produces hits but is not listed.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    docs = rebalance_partitions(docs, "doc_id")
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= sent_bytes:
        hits_df = with_struct_fields(docs, _search_by_broadcast(items, window))
    else:
        hits_df = _with_joined_hits(docs, items, window)
    return hits_df.withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (max_words_per_hit * F.col("n_hit") >= F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words_per_hit: int = 20
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, with only their original columns."""
    return restore_columns(
        find_contamination(
            stash_columns(docs), benchmark, window, max_words_per_hit
        ).filter("not contaminated")
    )


class BenchmarkIndex:
    """Pattern index over benchmark windows. A word's symbol is its 1-based vocabulary index, or 0 if unknown."""

    def __init__(self, items: pa.Table, window: int):
        words, word_counts = split_terms(items["text"].combine_chunks())
        self._vocabulary = pc.unique(words)
        symbols = self._symbols(words)
        row_indices, starts, lengths = get_pattern_windows(word_counts, window)

        # Deduplicate windows shared by many items, such as an instruction, into one pattern with a list of items.
        pattern_ids = factorize(_fingerprints(symbols, starts, lengths))
        first_indices = np.unique(pattern_ids, return_index=True)[1]
        starts, self._lengths = starts[first_indices].astype(np.int32), lengths[
            first_indices
        ].astype(np.int32)
        self._item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_codes = (
            pc.index_in(items["item_id"], self._item_ids)
            .fill_null(-1)
            .to_numpy()[row_indices]
        )
        item_pattern_ids, self._items = _distinct_pairs(
            pattern_ids[item_codes >= 0], item_codes[item_codes >= 0]
        )
        self._item_offsets = lengths_to_offsets(
            np.bincount(item_pattern_ids, minlength=len(first_indices))
        )

        scan_lengths = get_scan_lengths(self._lengths, window)
        self._pattern_sets = [
            (PatternSet(symbols, starts[indices], self._lengths[indices]), indices)
            for _, indices in group_indices_by_label(scan_lengths)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_words, n_hit, hit_spans, item_ids`` for each text."""
        block_results = [
            self._search_block(texts[block])
            for block in portions(byte_lengths(texts), BLOCK_BYTES)
        ]
        return pa.concat_arrays(block_results or [self._search_block(texts)])

    def _search_block(self, texts: pa.Array) -> pa.Array:
        words, word_counts = split_terms(texts)
        # Insert a 0 sentinel after each text so matches cannot cross text boundaries.
        symbols = np.insert(self._symbols(words), np.cumsum(word_counts), 0)
        text_offsets = lengths_to_offsets(word_counts + 1)[:-1]
        positions, pattern_ids = np.hstack(
            [np.empty((2, 0), np.int64), *self._occurrences(symbols)]
        )
        order = np.argsort(positions)
        starts, stops = merge_ranges(
            positions[order], (positions + self._lengths[pattern_ids])[order]
        )
        row_indices = np.searchsorted(text_offsets, starts, "right") - 1
        columns = {
            "n_words": word_counts,
            "n_hit": np.bincount(row_indices, stops - starts, len(texts)).astype(
                np.int64
            ),
            "hit_spans": span_lists(
                starts - text_offsets[row_indices],
                stops - text_offsets[row_indices],
                np.bincount(row_indices, None, len(texts)),
            ),
            "item_ids": self._item_lists(
                np.searchsorted(text_offsets, positions, "right") - 1,
                pattern_ids,
                len(texts),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def _occurrences(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        for pattern_set, pattern_ids in self._pattern_sets:
            for positions, local_indices in pattern_set.occurrences(symbols):
                yield np.stack([positions, pattern_ids[local_indices]])

    def _item_lists(
        self, row_indices: np.ndarray, pattern_ids: np.ndarray, n_rows: int
    ) -> pa.Array:
        row_indices, pattern_ids = _distinct_pairs(row_indices, pattern_ids)
        starts = self._item_offsets[pattern_ids]
        n_items = self._item_offsets[pattern_ids + 1] - starts
        row_indices, item_codes = _distinct_pairs(
            np.repeat(row_indices, n_items), self._items[expand_ranges(starts, n_items)]
        )
        offsets = pa.array(
            lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, self._item_ids.take(item_codes))

    def _symbols(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1


def _fingerprints(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = lengths
    for offset in range(lengths.max(initial=0)):
        hashes = hash_pairs(
            hashes, symbols[starts + np.minimum(offset, lengths - 1)].astype(np.int64)
        )
    return hashes


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.sort(first.astype(np.int64) << 32 | second)
    return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << 32)


def _search_by_broadcast(items: DataFrame, window: int) -> Column:
    """Return a column expression that searches ``text`` for ``items``. The caller must check the size of ``items``."""
    index = BenchmarkIndex(items.toArrow(), window)
    return F.arrow_udf(
        lambda texts: index.search(texts), _HITS_SCHEMA
    ).asNondeterministic()("text")


def _with_joined_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    join_key = text_digest(F.coalesce("text", F.lit("")))
    with scratch_space(docs.sparkSession) as scratch:
        hits_df = search_by_join(
            docs.select(join_key.alias("text_key"), "text"),
            rebalance_partitions(items, "text"),
            window,
            scratch,
        )
        hits_df = scratch.keep(hits_df, "contamination")
    joined_df, struct_name = left_join_as_struct(docs, hits_df, text_key=join_key)
    hits = F.col(struct_name)
    n_hit = F.aggregate(
        hits["hit_spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    fields = {
        "n_words": hits["n_words"],
        "n_hit": n_hit,
        "hit_spans": hits["hit_spans"],
        "item_ids": hits["item_ids"],
    }
    return joined_df.withColumns(fields).drop(struct_name)
