"""Build compact shingle sets from a corpus for use in a similarity join.

A shingle that is unique to one document only affects the size of its set. Each set is therefore stored as its size
and its shared shingles, rarest first. A document with too few shared shingles cannot match any other.

Two sets meet the Jaccard threshold ``t`` if and only if their symmetric difference is at most ``(1 - t) / (1 + t)``
of their combined size. A set's slack is its share of that budget minus its unique shingles. Two sets therefore match
if and only if the symmetric difference of their shared shingles is at most the sum of their slacks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.llm.arrays import (
    factorize,
    expand_ranges,
    from_binaries,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
)
from gazette.llm.frames import ScratchSpace, rebalance_partitions
from gazette.llm.repeats import (
    HashBlock,
    DuplicateHashes,
    estimate_words,
    find_duplicate_hashes,
)
from gazette.llm.words import hash_windows, split_and_hash_words

# Number of pairs or indicator matrix cells that ``Sets.overlaps`` materializes at once.
_WORK_CELLS = 1 << 20


class ShingledCorpus(NamedTuple):
    """A corpus as documents and their deduplicated shingle sets.

    ``documents`` has ``doc_id, size, digest``; the digest is null if the document cannot match any other.
    ``sets`` has one row per digest: the minimum ``doc_id``, ``copies``, ``size`` and the ``shared`` shingles.
    """

    documents: DataFrame
    sets: DataFrame


def shingle_corpus(
    docs: DataFrame, shingle_words: int, threshold: Fraction, scratch: ScratchSpace
) -> ShingledCorpus:
    """Count shingles across the corpus and deduplicate identical sets. For duplicate ids, keep the largest set."""
    texts = (
        rebalance_partitions(docs, "doc_id")
        .select(F.col("doc_id").cast("long"), "text")
        .dropna(subset="doc_id")
    )
    set_rows = find_duplicate_hashes(
        texts,
        partial(_build_shingle_block, shingle_words),
        estimate_words(docs),
        partial(_build_set_rows, threshold),
        "doc_id long, size long, n_shared long, digest binary, shared binary",
    )
    set_rows = scratch.stage(set_rows, "shingles")
    documents = (
        set_rows.groupBy("doc_id")
        .agg(F.max(F.struct("size", "digest")).alias("set"))
        .select("doc_id", "set.*")
    )
    documents = scratch.stage(documents, "documents")
    canonical_docs = (
        documents.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    sets = set_rows.join(canonical_docs, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    return ShingledCorpus(documents, scratch.stage(sets, "sets"))


class Sets:
    """In-memory representation of ``ShingledCorpus.sets`` rows within a task."""

    def __init__(self, table: pa.Table):
        self.doc_ids = table["doc_id"].to_numpy()
        self.sizes = table["size"].to_numpy()
        self.shingles, self.lengths = from_binaries(table["shared"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def slacks(self, threshold: Fraction) -> np.ndarray:
        return slack(self.sizes, self.lengths.astype(np.int64), threshold)

    def rarest(self, threshold: Fraction) -> pa.Array:
        """Return each set's rarest shingles for prefix filtering. Any two similar sets share at least one of them."""
        prefix_lengths = self.lengths - min_overlap(self.sizes, threshold) + 1
        offsets = pa.array(lengths_to_offsets(prefix_lengths), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.shingles[expand_ranges(self.starts, prefix_lengths)]
        )

    def overlaps(self, other: "Sets") -> np.ndarray:
        """Return the exact intersection size of the shared shingles for each pair of sets from ``self`` and ``other``.

        Shingles that are frequent on both sides are counted by matrix multiplication, and the rest by
        enumerating the pairs of sets that contain them.
        """
        codes = factorize(np.concatenate([self.shingles, other.shingles]))
        left = np.stack(
            [codes[: len(self.shingles)], lengths_to_segment_ids(self.lengths)],
            dtype=np.int32,
        )
        right = np.stack(
            [codes[len(self.shingles) :], lengths_to_segment_ids(other.lengths)],
            dtype=np.int32,
        )
        n_pairs = np.bincount(left[0], minlength=codes.max() + 1) * np.bincount(
            right[0], minlength=codes.max() + 1
        )
        is_frequent = 200 * n_pairs > (len(self) + 16) * (len(other) + 16)
        is_rare = ~is_frequent & (n_pairs > 0)

        counts = np.zeros((len(self), len(other)), np.int32)
        _count_frequent_overlaps(
            counts,
            left[:, is_frequent[left[0]]],
            right[:, is_frequent[right[0]]],
            np.cumsum(is_frequent) - 1,
        )
        _count_rare_overlaps(
            counts, left[:, is_rare[left[0]]], right[:, is_rare[right[0]]]
        )
        return counts


def _count_frequent_overlaps(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray, code_to_column: np.ndarray
) -> None:
    n_columns = int(code_to_column[-1]) + 1
    chunk_width = max(1, min(n_columns, _WORK_CELLS // max(counts.shape)))

    def iter_indicator_chunks(entries: np.ndarray, n_sets: int) -> Iterator[np.ndarray]:
        chunk_ids, columns = np.divmod(code_to_column[entries[0]], chunk_width)
        for chunk_id in range(-(-n_columns // chunk_width)):
            matrix = np.zeros((n_sets, chunk_width), np.float32)
            in_chunk = chunk_ids == chunk_id
            matrix[entries[1][in_chunk], columns[in_chunk]] = 1
            yield matrix

    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left, counts.shape[0]),
        iter_indicator_chunks(right, counts.shape[1]),
    ):
        counts += (left_chunk @ right_chunk.T).astype(np.int32)


def _count_rare_overlaps(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    postings = right[1][np.argsort(right[0])]
    offsets = lengths_to_offsets(np.bincount(right[0]))
    starts = offsets[left[0]]
    n_postings = np.diff(offsets)[left[0]]
    for chunk in portions(n_postings, _WORK_CELLS):
        row_offsets = np.repeat(
            left[1][chunk].astype(np.int64) * counts.shape[1], n_postings[chunk]
        )
        np.add.at(
            counts.ravel(),
            row_offsets + postings[expand_ranges(starts[chunk], n_postings[chunk])],
            np.int32(1),
        )


def slack_unit(threshold: Fraction) -> int:
    """Return the slack consumed by one shingle, scaled so that all slack values are integers."""
    return threshold.denominator + threshold.numerator


def slack(
    sizes: np.ndarray | Column, n_shared: np.ndarray | Column, threshold: Fraction
) -> np.ndarray | Column:
    return n_shared * slack_unit(threshold) - sizes * 2 * threshold.numerator


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return ``ceil(size * threshold)`` for each set size."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _build_shingle_block(
    shingle_words: int, batch: pa.RecordBatch
) -> tuple[HashBlock, np.ndarray]:
    hashes, counts = split_and_hash_words(pc.ascii_lower(batch["text"]))
    # Zero-pad non-empty texts shorter than the shingle size so that each produces one shingle.
    padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(counts), padding), 0)
    hashes, counts = hash_windows(hashes, counts + padding, shingle_words)
    sets = [np.sort(shingles) for shingles in np.split(hashes, np.cumsum(counts)[:-1])]
    sets = [
        shingles[np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]]
        for shingles in sets
    ]
    hashes, sizes = np.concatenate(sets), np.array(list(map(len, sets)))
    return (
        HashBlock(
            batch["doc_id"].to_numpy(),
            sizes,
            lengths_to_offsets(sizes)[:-1],
            np.arange(len(hashes)),
            hashes,
        ),
        hashes,
    )


def _build_set_rows(threshold: Fraction, repeats: DuplicateHashes) -> pa.Table:
    block, sizes = repeats.block, repeats.block.tags
    n_shared = np.bincount(block.rows_at(block.slots), minlength=len(sizes))
    offsets = lengths_to_offsets(n_shared)
    digests = [None] * len(sizes)
    shared = [None] * len(sizes)
    for row in np.flatnonzero(
        (n_shared >= min_overlap(sizes, threshold)) & (sizes > 0)
    ):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shared[row] = block.hashes[doc_slice][
            np.argsort(repeats.occurrences[doc_slice], kind="stable")
        ].tobytes()
        # A set with unique shingles cannot equal any other, so salt its digest with the document id.
        salt = (
            b"" if n_shared[row] == sizes[row] else b"#" + block.doc_ids[row].tobytes()
        )
        digests[row] = xxhash.xxh3_128_digest(shared[row] + salt)
    binary_columns = {
        "digest": pa.array(digests, pa.binary()),
        "shared": pa.array(shared, pa.binary()),
    }
    return pa.table(
        {"doc_id": block.doc_ids, "size": sizes, "n_shared": n_shared} | binary_columns
    )
