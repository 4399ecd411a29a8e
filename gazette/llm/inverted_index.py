"""An inverted index with posting lists sharded by document.

Each task indexes its own partition, one shard at a time, so neither texts nor individual postings are
shuffled. A row holds a term's postings for a single shard, which bounds row size even for frequent terms.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gazette.llm.arrays import dictionary_encode, lengths_to_segment_ids, to_binaries
from gazette.llm.frames import ScratchSpace, rebalance_partitions
from gazette.llm.words import blocks, split_terms
from gazette.workspace import write_with_metrics

# A shard is flushed when it reaches either the document limit or the posting limit.
SHARD_DOCUMENTS = 8_192
SHARD_POSTINGS = 2_000_000

# Maximum size of a vocabulary to broadcast so that tasks index only its terms.
MAX_VOCABULARY_BYTES = 1 << 20

# A document's index within its shard, and the term frequency in that document.
POSTING_DTYPE = np.dtype([("place", "<i4"), ("count", "<i4")])

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "postings": pa.binary(),
        "n_postings": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "n_terms": pa.int64(),
    }
)


class InvertedIndex(NamedTuple):
    """``lists`` has columns ``term, shard, postings, n_postings``; ``shards`` has ``shard, doc_ids, lengths``.

    ``n_documents`` counts documents with at least one term, and ``n_terms`` counts all term occurrences.
    """

    lists: DataFrame
    shards: DataFrame
    n_documents: int
    n_terms: int


def build_index(
    docs: DataFrame,
    scratch: ScratchSpace,
    query_terms: DataFrame | None = None,
    shard_documents: int = SHARD_DOCUMENTS,
) -> InvertedIndex:
    """Index the full ``text`` of every row with a non-null ``doc_id``, in one pass.

    If ``query_terms`` is given and small enough to broadcast, posting lists are built only for those terms.
    Document lengths and totals always count every term.
    """
    texts = (
        rebalance_partitions(docs, "doc_id")
        .select(F.col("doc_id").cast("long"), "text")
        .dropna(subset="doc_id")
    )
    index_partition = partial(
        _build_shards,
        None if query_terms is None else _collect_vocabulary_if_small(query_terms),
        shard_documents,
    )
    totals = (
        F.zeroifnull(F.sum(size)) for size in (F.array_size("doc_ids"), "n_terms")
    )
    index_df, *totals = write_with_metrics(
        scratch.stage,
        texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)),
        "index",
        *totals,
    )
    posting_lists = index_df.where(F.isnotnull("term")).select(
        "term", "shard", "postings", "n_postings"
    )
    return InvertedIndex(
        posting_lists,
        index_df.where(F.isnull("term")).select("shard", "doc_ids", "lengths"),
        *totals,
    )


def _collect_vocabulary_if_small(query_terms: DataFrame) -> pa.Array | None:
    terms = query_terms.select("term").distinct()
    if (
        terms.agg(F.sum(F.octet_length("term") + 4)).first()[0] or 0
    ) > MAX_VOCABULARY_BYTES:
        return None
    return terms.toArrow()["term"].combine_chunks()


def _build_shards(
    vocabulary: pa.Array | None, shard_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = _Shard(TaskContext.get().partitionId() << 32)
    for batch in blocks(batches, "text"):
        while len(batch):
            remaining_capacity = shard_documents - len(shard.doc_ids)
            shard.add(batch[:remaining_capacity], vocabulary)
            batch = batch[remaining_capacity:]
            if (
                len(shard.doc_ids) == shard_documents
                or shard.n_postings >= SHARD_POSTINGS
            ):
                yield from shard.rows()
                shard = _Shard(shard.number + 1)
    if shard.doc_ids:
        yield from shard.rows()


class _Shard:
    def __init__(self, number: int):
        self.number, self.n_postings = number, 0
        self.doc_ids: list[int] = []
        self._lengths: list[int] = []
        # One tuple per batch: (terms, posting list sizes, concatenated posting lists).
        self._parts: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def add(self, batch: pa.RecordBatch, vocabulary: pa.Array | None) -> None:
        terms, doc_lengths = split_terms(batch["text"])
        vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
        term_ids = (
            pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        )
        doc_indices = len(self.doc_ids) + lengths_to_segment_ids(
            doc_lengths[doc_lengths > 0]
        )
        packed_pairs, term_frequencies = np.unique(
            (term_ids << 32 | doc_indices)[term_ids >= 0], return_counts=True
        )
        unique_term_ids, sizes = np.unique(packed_pairs >> 32, return_counts=True)
        postings = np.empty(len(packed_pairs), POSTING_DTYPE)
        postings["place"], postings["count"] = (
            packed_pairs & 0xFFFFFFFF,
            term_frequencies,
        )
        self._parts.append(
            (vocabulary.take(unique_term_ids), sizes, postings.view(np.int64))
        )
        self.n_postings += len(postings)
        self.doc_ids += batch["doc_id"].filter(doc_lengths > 0).to_pylist()
        self._lengths += doc_lengths[doc_lengths > 0].tolist()

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Yield a batch with the shard's document metadata row, then a batch with one row per term."""
        metadata = {
            "doc_ids": self.doc_ids,
            "lengths": self._lengths,
            "n_terms": sum(self._lengths),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": self.number} | metadata], _INDEX_SCHEMA
        )
        terms, sizes, postings = zip(*self._parts)
        terms = dictionary_encode(pa.concat_arrays(terms))
        term_ids = np.repeat(terms.indices.to_numpy(), np.concatenate(sizes))
        sizes = np.bincount(term_ids)
        columns = {
            "shard": np.full(len(sizes), self.number),
            "term": terms.dictionary,
            "postings": to_binaries(
                np.concatenate(postings)[np.argsort(term_ids, kind="stable")], sizes
            ),
            "n_postings": sizes,
        }
        yield pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(sizes), field.type))
                for field in _INDEX_SCHEMA
            ],
            _INDEX_SCHEMA,
        )
