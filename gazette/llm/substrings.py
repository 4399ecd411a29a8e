"""Substring deduplication by iteratively doubling the window length.

Only the first level scans every window in the corpus. A window of twice the length can repeat only if both
of its halves do, so each later level builds its candidates from the previous level's repeated windows and
derives their hashes from the hashes of their halves, without rereading the text.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.arrays import (
    expand_ranges,
    from_binaries,
    merge_ranges,
    lengths_to_offsets,
    span_lists,
    to_binaries,
)
from gazette.llm.frames import (
    ScratchSpace,
    with_struct_fields,
    left_join_as_struct,
    rebalance_partitions,
    scratch_space,
)
from gazette.llm.repeats import (
    HashBlock,
    DuplicateHashes,
    estimate_words,
    find_duplicate_hashes,
)
from gazette.llm.words import SPANS_TYPE, hash_pairs, hash_windows, split_and_hash_words

# One row per document with repeated windows: the ranges of their start positions (`starts`), their hashes
# (`names`), and the start ranges of those that also occur in a document with a smaller id (`seen_before`).
_LEVEL_SCHEMA = f"doc_id long, text_key long, starts {SPANS_TYPE}, names binary, n_windows long, seen_before {SPANS_TYPE}"
_REMOVAL_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, measure_repeats: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input. Every row of ``docs`` is returned, with these columns added or replaced:

    - ``text``: the remaining text. Whitespace is preserved unless it directly follows a removed passage.
    - ``n_words``, ``n_removed``, and ``removed_spans``, the half-open ranges of removed words.
    - ``longest_repeat``: the largest length ``window * 2**k`` at which a window of the document occurs again
      anywhere, or 0. This distinguishes boilerplate from copied articles. Doubling continues until no candidates
      remain; if ``measure_repeats`` is false it stops at ``window``, the length that determines what is removed.

    A null text stays null and has no words. Passages repeated only within one document are kept. Rows that share
    an id are processed independently and not deduplicated against each other; rows with a null id are excluded
    from matching. Windows are compared by hash; the false positive rate is one in 1e10 even with 1e12 candidates.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    docs = rebalance_partitions(docs, "doc_id")
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "text_key": F.xxhash64("text")}
    texts = docs.select(
        *(col.alias(name) for name, col in join_keys.items()), "text"
    ).dropna()
    with scratch_space(docs.sparkSession) as scratch:
        level_dfs = [
            docs.sparkSession.createDataFrame(
                [], f"doc_id long, text_key long, length long, starts {SPANS_TYPE}"
            )
        ]
        for length, level_df in iter_repeated_windows(texts, window, scratch):
            if length >= window:
                starts = F.when(F.lit(length == window), F.col("seen_before"))
                level_dfs.append(level_df.select(*join_keys, F.lit(length), starts))
                if not measure_repeats:
                    break
        by_text = reduce(DataFrame.union, level_dfs).groupBy(*join_keys)
        matches = by_text.agg(
            F.max("length").alias("length"), F.any_value("starts", True).alias("starts")
        )
        matches = scratch.keep(matches, "repeated-passages")

    joined, match_col = left_join_as_struct(docs, matches, **join_keys)
    removal_udf = F.arrow_udf(
        lambda texts, starts: _remove_windows_from_batch(window, texts, starts),
        _REMOVAL_SCHEMA,
    )
    joined = with_struct_fields(
        joined, removal_udf.asNondeterministic()("text", F.col(match_col)["starts"])
    )
    return joined.withColumn(
        "longest_repeat", F.coalesce(F.col(match_col)["length"], F.lit(0))
    ).drop(match_col)


def iter_repeated_windows(
    texts: DataFrame, window: int, scratch: ScratchSpace
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(length, repeated windows)`` for half of ``window``, ``window``, twice that and so on, until none remain."""
    length = (window + 1) // 2
    df = texts
    hash_candidates = partial(_hash_all_windows, length)
    n_candidates = estimate_words(texts)
    while True:
        df = scratch.stage(
            find_duplicate_hashes(
                df, hash_candidates, n_candidates, _build_level_rows, _LEVEL_SCHEMA
            ),
            f"windows-{length}",
        )
        if not (n_candidates := df.agg(F.sum("n_windows")).first()[0]):
            return
        yield length, df
        step = min(length, window - length) if length < window else length
        df = df.select("doc_id", "text_key", "starts", "names")
        hash_candidates = partial(_hash_doubled_windows, step)
        length += step


def _hash_all_windows(
    length: int, batch: pa.RecordBatch
) -> tuple[HashBlock, np.ndarray]:
    hashes, window_counts = hash_windows(*split_and_hash_words(batch["text"]), length)
    first_slots = lengths_to_offsets(window_counts + 1)[:-1]
    return (
        _block(batch, first_slots, expand_ranges(first_slots, window_counts), hashes),
        hashes,
    )


def _hash_doubled_windows(
    step: int, batch: pa.RecordBatch
) -> tuple[HashBlock, np.ndarray]:
    """Hash each repeated window together with the repeated window that starts ``step`` words later, if any."""
    ranges = batch["starts"].flatten()
    counts = batch["starts"].value_lengths().to_numpy()
    starts = ranges.field("start").to_numpy()
    stops = ranges.field("stop").to_numpy()
    # Space documents more than `step` slots apart so that windows never pair across a document boundary.
    first_slots = lengths_to_offsets(stops[np.cumsum(counts) - 1] + step)[:-1]
    slots = expand_ranges(starts + np.repeat(first_slots, counts), stops - starts)
    right_indices = np.minimum(np.searchsorted(slots, slots + step), len(slots) - 1)
    has_pair = slots[right_indices] == slots + step
    hashes, _ = from_binaries(batch["names"])
    left = hashes[has_pair]
    right = hashes[right_indices[has_pair]]
    return _block(
        batch, first_slots, slots[has_pair], hash_pairs(left, right)
    ), hash_pairs(right, ~left)


def _block(
    batch: pa.RecordBatch,
    first_slots: np.ndarray,
    slots: np.ndarray,
    hashes: np.ndarray,
) -> HashBlock:
    return HashBlock(
        batch["doc_id"].to_numpy(),
        batch["text_key"].to_numpy(),
        first_slots,
        slots,
        hashes,
    )


def _build_level_rows(repeats: DuplicateHashes) -> pa.Table:
    block = repeats.block

    def slots_to_spans(slots: np.ndarray) -> pa.Array:
        starts, stops = merge_ranges(slots, slots + 1)
        rows = block.rows_at(starts)
        doc_offsets = block.first_slots[rows]
        return span_lists(
            starts - doc_offsets,
            stops - doc_offsets,
            np.bincount(rows, minlength=len(block.doc_ids)),
        )

    n_windows = np.bincount(block.rows_at(block.slots), minlength=len(block.doc_ids))
    columns = {
        "doc_id": block.doc_ids,
        "text_key": block.tags,
        "starts": slots_to_spans(block.slots),
        "names": to_binaries(block.hashes, n_windows),
        "n_windows": n_windows,
        "seen_before": slots_to_spans(block.slots[repeats.seen_before]),
    }
    return pa.table(columns).filter(n_windows > 0)


def _remove_windows_from_batch(
    window: int, texts: pa.Array, window_starts: pa.Array
) -> pa.Array:
    results = [
        _remove_windows_from_text(text.as_py(), starts or [], window)
        for text, starts in zip(
            texts.cast(pa.large_binary()), window_starts.to_pylist()
        )
    ]
    cleaned_texts, n_words, spans = zip(*results) if results else ((), (), ())
    starts, stops = (
        np.array([span for doc_spans in spans for span in doc_spans], np.int64)
        .reshape(-1, 2)
        .T
    )
    columns = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(
            [sum(stop - start for start, stop in doc_spans) for doc_spans in spans],
            pa.int64(),
        ),
        "removed_spans": span_lists(
            starts, stops, [len(doc_spans) for doc_spans in spans]
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


def _remove_windows_from_text(
    text: bytes | None, window_starts: list[dict], window: int
) -> tuple[bytes | None, int, list]:
    """Return the text with the given windows removed, its original word count, and the removed word ranges."""
    byte_values = np.frombuffer(b" %b " % (text or b""), np.uint8)
    is_space = (byte_values == 32) | (byte_values - 9 < 5)
    word_offsets = np.flatnonzero(is_space[:-1] > is_space[1:])
    if not window_starts:
        return text, len(word_offsets), []
    starts, stops = np.array(
        [(span["start"], span["stop"] + window - 1) for span in window_starts]
    ).T
    starts, stops = merge_ranges(starts, stops)
    offsets = np.append(word_offsets, len(text))
    cleaned = b"".join(
        text[a:b] for a, b in zip([0, *offsets[stops]], [*offsets[starts], len(text)])
    )
    return (
        cleaned.rstrip() if stops[-1] == len(word_offsets) else cleaned,
        len(word_offsets),
        list(zip(starts, stops)),
    )
