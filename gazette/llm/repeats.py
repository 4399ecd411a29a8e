"""Find duplicate hashes in a corpus that has roughly one hash per word.

One Spark row per hash would shuffle several times the size of the text. Instead, each task pre-aggregates the
hash counts of a block of documents and packs the distinct hashes into one request row (packet) per bucket.
Buckets sum the counts and respond only for duplicates, so most hashes are never shuffled back. A block requests
each hash once, regardless of how many of its documents contain it, so a hot hash cannot skew a bucket.

With very many buckets, each packet would hold too few hashes, so requests are routed through relays. A relay
aggregates several blocks' requests for a range of buckets, forwards them, and routes the responses back to
each requester (``asker``).
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.arrays import factorize, group_indices_by_label
from gazette.llm.frames import estimate_num_tasks
from gazette.llm.words import blocks

# Target number of hashes per bucket or relay, and maximum number of destinations per task.
HASHES_PER_BUCKET = 750_000
MAX_FAN_OUT = 4_096

# Keeps the input of each task at about 50 MB, regardless of corpus size.
_BUCKETS_PER_TASK = 4

# Low estimate of the bytes per word in prose.
_BYTES_PER_WORD = 6

# Packet types: requests, responses, and three kinds of metadata that a requester sends itself to decode responses.
_QUESTIONS, _ANSWERS, _DOCUMENTS, _FOLLOWERS, _RELAYED = range(5)
_PACKET_DDL = "bucket long, asker long, kind long, hashes binary, numbers binary"
_PACKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "asker": pa.int64(),
        "kind": pa.int64(),
        "hashes": pa.binary(),
        "numbers": pa.binary(),
    }
)


class HashBlock(NamedTuple):
    """Hashes for a block of documents sorted by id.

    Each document has a range of slots starting at its ``first_slots`` entry, and an opaque ``tags`` value
    that is passed through unchanged. ``slots`` is sorted ascending and holds the position of each hash.
    """

    doc_ids: np.ndarray
    tags: np.ndarray
    first_slots: np.ndarray
    slots: np.ndarray
    hashes: np.ndarray

    def rows_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the row index of the document that contains each slot."""
        return np.searchsorted(self.first_slots, slots, "right") - 1


class DuplicateHashes(NamedTuple):
    """A block's duplicate hashes, with each one's total count and whether it also occurs under a smaller ``doc_id``."""

    block: HashBlock
    occurrences: np.ndarray
    seen_before: np.ndarray


# Builds a block from a record batch, along with a second hash of each hashed value that is used to route
# requests. A routing hash that is independent of the first reduces false matches from hash collisions.
BlockFactory = Callable[[pa.RecordBatch], tuple[HashBlock, np.ndarray]]


def estimate_words(docs: DataFrame) -> int:
    """Estimate the total number of words in the ``text`` column."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def find_duplicate_hashes(
    df: DataFrame,
    make_block: BlockFactory,
    n_hashes: int,
    finalize: Callable[[DuplicateHashes], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to the duplicate hashes of each block that ``make_block`` builds from ``df``.

    ``df`` must have a non-null ``doc_id``, and its last column determines the number of rows per block.
    ``n_hashes`` is an estimate used only to size the buckets.
    Rows are sorted within partitions and packets within groups, so a retried task produces
    identical output.
    """
    n_buckets = max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        n_hashes // HASHES_PER_BUCKET,
    )
    n_hops = ceil(log(n_buckets, MAX_FAN_OUT))
    fan_out = ceil(n_buckets ** (1 / n_hops))
    first_hop, *relay_hops = (
        _RoutingHop(fan_out, fan_out**remaining)
        for remaining in reversed(range(n_hops))
    )

    packets = df.sortWithinPartitions("doc_id", *df.columns)
    packets = packets.mapInArrow(
        partial(_emit_block_requests, make_block, first_hop), _PACKET_DDL
    )
    steps = [("bucket", partial(_relay_requests, hop)) for hop in relay_hops]
    steps += [
        ("bucket", _handle_requests),
        *[("asker", _relay_responses)] * len(relay_hops),
    ]
    n_tasks = estimate_num_tasks(df, n_buckets, _BUCKETS_PER_TASK)
    for key, step in steps:
        packets = _apply_per_group(
            packets.repartition(n_tasks, key), key, step, _PACKET_DDL
        )
    return _apply_per_group(
        packets.repartition(n_tasks, "asker"),
        "asker",
        lambda g: finalize(_collect_duplicates(g)),
        schema,
    )


def _apply_per_group(
    packets: DataFrame, key: str, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return packets.groupBy(key).applyInArrow(lambda group: step(group), schema)


class _RoutingHop(NamedTuple):
    """One level of the routing tree, which splits requests across ``fan_out`` ranges of ``width`` buckets or relays."""

    fan_out: int
    width: int

    def questions(
        self,
        origin: int,
        asker: int,
        routing_keys: np.ndarray,
        hashes: np.ndarray,
        *numbers,
    ) -> Iterator[tuple]:
        """Yield requests for the ranges starting at ``origin``. ``numbers`` holds each hash's slot, count and minimum id."""
        for range_index, indices in group_indices_by_label(routing_keys % self.fan_out):
            bucket = origin + range_index * self.width + asker % self.width
            yield bucket, asker, _QUESTIONS, hashes[
                indices
            ].tobytes(), _compress_columns(*(col[indices] for col in numbers))

    def note(self, origin: int, asker: int, kind: int, *numbers: np.ndarray) -> tuple:
        return (
            origin + asker % (self.fan_out * self.width),
            asker,
            kind,
            b"",
            _compress_columns(*numbers),
        )


class _HashCounts:
    """Decoded requests, with the total count and minimum document id of each distinct hash."""

    def __init__(self, packets: pa.Table):
        self.hashes, (self.slots, counts, doc_ids), self.askers = _contents(
            packets, _QUESTIONS, 3
        )
        self.codes = factorize(self.hashes)
        self.totals = np.bincount(self.codes, counts).astype(np.int64)
        self.smallest_ids = np.full(len(self.totals), np.iinfo(np.int64).max)
        np.minimum.at(self.smallest_ids, self.codes, doc_ids)
        self.seen_before = self.smallest_ids[self.codes] < doc_ids


def _emit_block_requests(
    make_block: BlockFactory, hop: _RoutingHop, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(blocks(batches, column=-1)):
        yield from _build_requests(
            hop,
            _requester_id("block", TaskContext.get().partitionId(), block_index),
            *make_block(batch),
        )


def _build_requests(
    hop: _RoutingHop, asker: int, block: HashBlock, routing_keys: np.ndarray
) -> list[pa.RecordBatch]:
    """Build requests for the first occurrence of each hash in a block. Later occurrences reuse its response."""
    codes = factorize(block.hashes)
    is_first = _first_occurrence_mask(codes)
    slots = block.slots[is_first]
    numbers = slots, np.bincount(codes), block.doc_ids[block.rows_at(slots)]
    packets = [
        hop.note(0, asker, _DOCUMENTS, block.doc_ids, block.tags, block.first_slots),
        hop.note(0, asker, _FOLLOWERS, block.slots[~is_first], slots[codes[~is_first]]),
        *hop.questions(
            0, asker, routing_keys[is_first], block.hashes[is_first], *numbers
        ),
    ]
    return _packets_to_table(packets).to_batches()


def _relay_requests(hop: _RoutingHop, packets: pa.Table) -> pa.Table:
    relay = packets["bucket"][0].as_py()
    counts = _HashCounts(packets)
    origin = relay - relay % (hop.fan_out * hop.width)
    asker = _requester_id("relay", hop.width, relay)
    hashes = counts.hashes[_first_occurrence_mask(counts.codes)]
    routing_keys = hashes // (hop.fan_out * hop.width)
    requests = hop.questions(
        origin,
        asker,
        routing_keys,
        hashes,
        np.arange(len(hashes)),
        counts.totals,
        counts.smallest_ids,
    )
    metadata = hop.note(
        origin,
        asker,
        _RELAYED,
        counts.askers,
        counts.slots,
        counts.codes,
        counts.seen_before,
    )
    return pa.concat_tables(
        [_packets_to_table([metadata, *requests]), _drop_packets(packets, _QUESTIONS)]
    )


def _handle_requests(packets: pa.Table) -> pa.Table:
    counts = _HashCounts(packets)
    responses = _build_responses(
        counts.askers,
        counts.hashes,
        counts.slots,
        counts.totals[counts.codes],
        counts.seen_before,
    )
    return pa.concat_tables([responses, _drop_packets(packets, _QUESTIONS)])


def _relay_responses(packets: pa.Table) -> pa.Table:
    """Forward a relay's responses to its requesters. Groups with no responses yet pass their metadata through."""
    if _ANSWERS not in packets["kind"].to_numpy():
        return packets
    _, (requesters, slots, codes, seen_locally), _ = _contents(packets, _RELAYED, 4)
    hashes, (duplicate_codes, totals, seen_elsewhere), _ = _contents(
        packets, _ANSWERS, 3
    )
    responses_by_code = np.zeros((3, len(codes)), np.int64)
    responses_by_code[:, duplicate_codes] = hashes, totals, seen_elsewhere
    hashes, totals, seen_elsewhere = responses_by_code[:, codes]
    return _build_responses(
        requesters, hashes, slots, totals, seen_locally | seen_elsewhere
    )


def _build_responses(
    requesters: np.ndarray,
    hashes: np.ndarray,
    slots: np.ndarray,
    totals: np.ndarray,
    seen_before: np.ndarray,
) -> pa.Table:
    """Build one response packet per requester with duplicate hashes. Inputs must be grouped by requester."""
    duplicate_indices = np.flatnonzero(totals > 1)
    return _packets_to_table(
        (
            0,
            requesters[idx[0]],
            _ANSWERS,
            hashes[idx].tobytes(),
            _compress_columns(slots[idx], totals[idx], seen_before[idx]),
        )
        for idx in np.split(
            duplicate_indices,
            np.flatnonzero(np.diff(requesters[duplicate_indices])) + 1,
        )
        if len(idx)
    )


def _collect_duplicates(packets: pa.Table) -> DuplicateHashes:
    """Assemble a block's duplicate hashes. Also called for relays with no responses, which produce an empty block."""
    _, documents, _ = _contents(packets, _DOCUMENTS, 3)
    _, (repeat_slots, original_slots), _ = _contents(packets, _FOLLOWERS, 2)
    hashes, (response_slots, totals, seen_before), _ = _contents(packets, _ANSWERS, 3)

    slot_order = np.argsort(response_slots)
    slots = np.concatenate([response_slots[slot_order], repeat_slots])
    response_indices = np.concatenate(
        [
            slot_order,
            slot_order[np.searchsorted(response_slots[slot_order], original_slots)],
        ]
    )
    order = np.argsort(slots, kind="stable")
    slots = slots[order]
    response_indices = response_indices[order]
    block = HashBlock(*documents, slots, hashes[response_indices])
    seen_in_block = (
        block.doc_ids[block.rows_at(slots)]
        > block.doc_ids[block.rows_at(response_slots[response_indices])]
    )
    return DuplicateHashes(
        block,
        totals[response_indices],
        seen_in_block | (seen_before[response_indices] == 1),
    )


def _requester_id(*names: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(names).encode()) >> 1


def _first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _packets_to_table(packets: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_PACKET_SCHEMA.names, packet)) for packet in packets], _PACKET_SCHEMA
    )


def _drop_packets(packets: pa.Table, kind: int) -> pa.Table:
    return packets.filter(packets["kind"].to_numpy() != kind).cast(_PACKET_SCHEMA)


def _contents(
    packets: pa.Table, kind: int, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode all packets of one kind into hashes, ``n_columns`` integer columns and each entry's requester id."""
    packets = packets.filter(packets["kind"].to_numpy() == kind).sort_by("asker")
    payloads = [
        _decompress_columns(compressed, n_columns)
        for compressed in packets["numbers"].to_pylist()
    ]
    hashes = np.frombuffer(b"".join(packets["hashes"].to_pylist()), np.int64)
    requesters = np.repeat(
        packets["asker"].to_numpy(), [payload.shape[1] for payload in payloads]
    )
    return (
        hashes,
        np.hstack([np.empty((n_columns, 0), np.int64), *payloads]),
        requesters,
    )


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Delta-encode and compress integer columns. The deltas are small, so byte shuffling improves compression."""
    deltas = np.array(columns, np.int64)
    deltas[:, 1:] -= deltas[:, :-1].copy()
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.copy(), 1)


def _decompress_columns(compressed: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .view(np.int64)
        .reshape(n_columns, -1)
        .cumsum(axis=1)
    )
