"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each task tokenizes and packs its own partition from a pool of a few thousand pieces at a time. A pool of that
size almost always contains an exact fit, so a larger one would not help and tokens are never shuffled.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.llm.frames import rebalance_partitions
from gazette.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from gazette.llm.words import blocks

# Start packing once the pool has enough tokens for this many sequences.
POOL_SEQUENCES = 2_000

# Bytes of text per tokenizer batch.
ENCODED_BYTES = 1 << 20

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_PIECES_DDL = ", ".join([*(f"{name} long" for name in _INTEGER_COLUMNS), "ids binary"])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``; null or blank text yields only that id. Documents
    are split at multiples of ``capacity``, and elsewhere only to fill a gap of more than ``max_slack`` tokens that
    no combination of whole pieces can fill. Only the last sequence of a partition can have more padding than that.

    Returns one row per piece: ``doc_id, start, length, doc_tokens``, ``sequence_id`` (unique, not consecutive),
    ``offset`` within the sequence, and ``ids`` as little-endian uint32 values. All rows are packed, including those
    with null or duplicate ids. Output is deterministic for a given partitioning, including across task retries.
    """
    texts = rebalance_partitions(docs, "doc_id").select(
        F.col("doc_id").cast("long"), "text"
    )
    texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "split", F.spark_partition_id()
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return texts.mapInArrow(
        partial(_pack_partition, definition, end_id, capacity, max_slack), _PIECES_DDL
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id, n_tokens``, piece start ``offsets`` and padded ``ids``.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    n_bytes = (
        _padded_length(F.col("n_tokens"), capacity) * TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    padded = F.rpad(ids, n_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def find_min_slack_fill(
    length_counts: Iterable[tuple[int, int]], remaining_capacity: int
) -> Counter[int]:
    """Return the piece counts by length that minimize slack, given ``(length, count)`` pairs in preference order.

    Solves bounded subset sum with a bitset: bit ``n`` is set if a subset of the pieces seen so far sums to ``n``.
    Counts are split into groups of 1, 2, 4 and so on, which can represent any count. Stops early on an exact fit.
    """
    reachable = 1
    capacity_mask = (2 << remaining_capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, remaining_capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> remaining_capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "_Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize]
        return _Piece(
            self.doc_id,
            self.start + start,
            len(ids) // TOKEN_ID_DTYPE.itemsize,
            self.doc_tokens,
            ids,
        )


class _PiecePool:
    """Buffer of pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self.n_tokens = 0
        self._capacity = capacity
        self._max_slack = max_slack
        self._lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = {}

    def add(self, piece: _Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)
        self.n_tokens += piece.length

    def fill_sequence(self) -> list[_Piece]:
        """Build a sequence from the longest piece, which is hardest to fit, plus the pieces that minimize slack."""
        sequence = [self._take(self._lengths[-1])]
        remaining = self._capacity - sequence[0].length
        candidate_lengths = (
            self._lengths[index]
            for index in reversed(range(bisect_right(self._lengths, remaining)))
        )
        selected = find_min_slack_fill(
            ((length, len(self._pieces[length])) for length in candidate_lengths),
            remaining,
        )
        sequence += map(self._take, selected.elements())
        if (
            slack := remaining - sum(selected.elements())
        ) > self._max_slack and self._lengths:
            oversized_piece = self._take(self._lengths[-1])
            sequence.append(oversized_piece.part(0, slack))
            self.add(oversized_piece.part(slack, oversized_piece.length))
        return sequence

    def _take(self, length: int) -> _Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.n_tokens -= length
        return piece


def _pack_partition(
    definition: str,
    end_id: int,
    capacity: int,
    max_slack: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_sequences() -> Iterator[tuple[int, list[_Piece]]]:
        pool = _PiecePool(capacity, max_slack)
        encoder = None
        end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        for batch in blocks(batches, "text", ENCODED_BYTES):
            encoder = encoder or TextEncoder(definition)
            partition_id = batch["split"][0].as_py()
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize + 1
                full_doc = _Piece(doc_id, 0, n_tokens, n_tokens, ids + end_bytes)
                for start in range(0, n_tokens, capacity):
                    pool.add(full_doc.part(start, start + capacity))
            if pool.n_tokens >= POOL_SEQUENCES * capacity:
                while pool.n_tokens >= capacity:
                    yield partition_id, pool.fill_sequence()
        while pool.n_tokens:
            yield partition_id, pool.fill_sequence()

    def iter_rows() -> Iterator[tuple]:
        for sequence_index, (partition_id, sequence) in enumerate(iter_sequences()):
            offset = 0
            for piece in sequence:
                yield *piece[:4], (
                    partition_id << 32
                ) + sequence_index, offset, piece.ids
                offset += piece.length

    for chunk in batched(iter_rows(), 2_000):
        yield pa.RecordBatch.from_pydict(
            dict(zip(_PIECES_SCHEMA.names, zip(*chunk))), _PIECES_SCHEMA
        )


def _padded_length(n_tokens: Column, capacity: int) -> Column:
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
