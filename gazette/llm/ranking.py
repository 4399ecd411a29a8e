"""Top-k lexical search with integer BM25 scores, using pipelined term partitioning.

Terms are partitioned by document frequency, from rarest to most frequent, and each partition is owned by one
pipeline stage (``owner``). Query items are processed in batches (``bundle``) that hold their partial scores in
sparse accumulators. Each stage cogroups the bundles with its posting lists and adds their score contributions.
The top k documents are selected after the last stage.

Each bundle is replicated per index shard, so group size is bounded even if a term appears in every document.
Scores never decrease, so an accumulator is pruned once the remaining terms cannot raise it to the item's k-th
highest score. This keeps the bundles small without changing the results.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.arrays import lengths_to_offsets
from gazette.llm.frames import scratch_space, estimate_num_tasks
from gazette.llm.inverted_index import (
    POSTING_DTYPE,
    SHARD_DOCUMENTS,
    InvertedIndex,
    build_index,
)
from gazette.llm.words import split_terms
from gazette.operators.skew import assign_global_positions

BUNDLE_ITEMS = 256

# Ratio between the maximum document frequencies of consecutive term partitions.
_OWNER_RATIO = 8

# Exclusive upper bound on a query term occurrence's score per unit of weight, for any term frequency in the document.
_IMPACT_SCALE = 1_000_000

_ROUTING_KEY = ["bundle", "shard"]
_HITS_SCHEMA = "item_no long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in percent. Integer sums are order-independent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: Column, index: InvertedIndex) -> Column:
        """Return a term's non-negative inverse document frequency, in thousandths."""
        return F.floor(1000 * F.ln((2 * index.n_documents + 2) / (2 * doc_freq + 1)))

    def norm(self, doc_length: Column, index: InvertedIndex) -> Column:
        """Return a document's length normalisation factor, in percent."""
        relative_length = F.call_function(
            "div", self.b_percent * doc_length * index.n_documents, F.lit(index.n_terms)
        )
        return 100 - self.b_percent + relative_length

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1000
            * _IMPACT_SCALE
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * norms)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: BM25Params = BM25Params(),
    n_owners: int = 4,
    bundle_items: int = BUNDLE_ITEMS,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; other columns are ignored. Text is tokenized
    with ``split_terms``, and every occurrence of a term in an item counts. Ties are broken by ascending ``doc_id``.
    The last three arguments only affect partitioning.

    Text that is null or has no terms matches nothing and is excluded from all statistics. Empty input returns no rows.
    Every row of ``docs`` with a non-null id is a document, including duplicates. Rows of ``items`` are deduplicated,
    and rows with the same id (including null) are merged into one item with all of their terms.
    """
    if min(k, n_owners, bundle_items, shard_documents) < 1:
        raise ValueError(
            "The numbers of results, owners, items and documents must be positive."
        )
    with scratch_space(docs.sparkSession) as scratch:
        item_ids, n_items = assign_global_positions(items.select("item_id").distinct())
        item_ids = item_ids.select("item_id", (F.col("position") - 1).alias("item_no"))
        terms = scratch.stage(_count_item_terms(items, item_ids), "item-terms")
        index = build_index(docs, scratch, terms, shard_documents)
        weighted_terms = scratch.stage(
            _weight_terms(terms, index, scoring, n_owners, bundle_items),
            "weighted-terms",
        )

        n_bundles = ceil(n_items / bundle_items)
        pipeline = _ScoringPipeline(
            k,
            scoring,
            bundle_items,
            estimate_num_tasks(docs, n_bundles * index.shards.count(), 8),
        )
        bundles = _init_bundles(weighted_terms, index, scoring, n_bundles)
        for owner in range(n_owners):
            bundles = pipeline.visit(
                bundles, owner, _get_owner_postings(owner, weighted_terms, index)
            )

        rank = F.row_number().over(
            Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id")
        )
        top_k = (
            pipeline.unpack(bundles).withColumn("rank", rank).filter(F.col("rank") <= k)
        )
        return scratch.keep(
            top_k.join(item_ids, "item_no").select(
                "item_id", "rank", "doc_id", "score"
            ),
            "ranking",
        )


def _count_item_terms(items: DataFrame, item_ids: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        terms, counts = split_terms(texts)
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(counts), pa.int32()), terms
        )

    texts = items.select(F.col("item_id").alias("own_id"), "text").distinct()
    terms = F.explode(
        F.arrow_udf(tokenize, "array<string>").asNondeterministic()("text")
    ).alias("term")
    occurrences = texts.join(item_ids, F.equal_null("own_id", "item_id")).select(
        "item_no", terms
    )
    return occurrences.groupBy("item_no", "term").agg(F.count("*").alias("repeats"))


def _weight_terms(
    terms: DataFrame,
    index: InvertedIndex,
    scoring: BM25Params,
    n_owners: int,
    bundle_items: int,
) -> DataFrame:
    """Return each positively weighted item term with its owner stage, the item's bundle and slot, and its weight."""
    doc_freq = F.col("frequency")
    item_no = F.col("item_no")
    doc_freqs = index.lists.groupBy("term").agg(F.sum("n_postings").alias("frequency"))
    rarity = F.floor(F.log(float(_OWNER_RATIO), index.n_documents / doc_freq))
    weighted_terms = terms.join(doc_freqs, "term").select(
        "term",
        F.greatest(n_owners - 1 - rarity, F.lit(0)).alias("owner"),
        F.floor(item_no / bundle_items).alias("bundle"),
        (item_no % bundle_items).alias("slot"),
        (F.col("repeats") * scoring.weight(doc_freq, index)).alias("factor"),
    )
    return weighted_terms.filter("factor > 0")


def _init_bundles(
    weighted_terms: DataFrame, index: InvertedIndex, scoring: BM25Params, n_bundles: int
) -> DataFrame:
    """Create one row per bundle and shard with empty accumulators. ``prospects`` holds per-stage score upper bounds."""
    max_gains = weighted_terms.groupBy("bundle", "slot", "owner").agg(
        (F.sum("factor") * _IMPACT_SCALE).alias("gain")
    )
    upper_bounds = max_gains.groupBy("bundle").agg(
        F.collect_list(F.struct("slot", "owner", "gain")).alias("prospects")
    )
    norms = F.transform("lengths", lambda length: scoring.norm(length, index)).alias(
        "norms"
    )
    bundle = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bundles - 1))).alias(
        "bundle"
    )
    shard_bundles = index.shards.select("shard", "doc_ids", norms).select("*", bundle)
    return shard_bundles.join(upper_bounds, "bundle").withColumns(
        {"cells": F.lit(b""), "scores": F.lit(b"")}
    )


def _get_owner_postings(
    owner: int, weighted_terms: DataFrame, index: InvertedIndex
) -> DataFrame:
    """Return a stage's posting lists, replicated per bundle that queries them, with the item slots and weights."""
    bundle_terms = weighted_terms.filter(F.col("owner") == owner).groupBy(
        "bundle", "term"
    )
    bundle_terms = bundle_terms.agg(
        F.collect_list(F.struct("slot", "factor")).alias("asks")
    )
    return index.lists.join(bundle_terms, "term").select(
        *(F.col(name).alias(name) for name in _ROUTING_KEY), "postings", "asks"
    )


@dataclass(frozen=True)
class _ScoringPipeline:
    """BM25 scoring stages. Accumulators form a sparse item-by-document matrix: ``scores`` at flat indices ``cells``."""

    k: int
    scoring: BM25Params
    bundle_items: int
    n_tasks: int

    def visit(
        self, bundles: DataFrame, owner: int, posting_lists: DataFrame
    ) -> DataFrame:
        left, right = (
            df.repartition(self.n_tasks, *_ROUTING_KEY).groupBy(*_ROUTING_KEY)
            for df in (bundles, posting_lists)
        )
        return left.cogroup(right).applyInArrow(
            lambda bundle, postings: self.add(owner, bundle, postings), bundles.schema
        )

    def unpack(self, bundles: DataFrame) -> DataFrame:
        """Explode bundles into one row per accumulator."""
        return bundles.mapInArrow(
            lambda batches: (self._hits(row) for b in batches for row in b.to_pylist()),
            _HITS_SCHEMA,
        )

    def add(self, owner: int, bundle: pa.Table, posting_lists: pa.Table) -> pa.Table:
        """Add one stage's score contributions to a bundle and prune accumulators that cannot reach the top k."""
        doc_ids, norms = (
            bundle[name][0].values.to_numpy() for name in ("doc_ids", "norms")
        )
        slots, owners, max_gains = (
            field.to_numpy() for field in bundle["prospects"][0].values.flatten()
        )
        scores = np.zeros((slots.max() + 1, len(doc_ids)), np.int64)
        cells, partial_scores = (
            np.frombuffer(bundle[name][0].as_py(), np.int64)
            for name in ("cells", "scores")
        )
        scores.ravel()[cells] = partial_scores
        for packed, item_weights in zip(
            posting_lists["postings"].to_pylist(), posting_lists["asks"].to_pylist()
        ):
            postings = np.frombuffer(packed, POSTING_DTYPE)
            doc_indices = postings["place"].astype(np.intp)
            impacts = self.scoring.impacts(postings["count"], norms[doc_indices])
            for item_weight in item_weights:
                scores[item_weight["slot"]][doc_indices] += (
                    item_weight["factor"] * impacts
                )

        remaining_gains = np.zeros(len(scores), np.int64)
        np.add.at(remaining_gains, slots, max_gains * (owners > owner))
        candidates = [
            self._contenders(item_scores, gain, doc_ids)
            for item_scores, gain in zip(scores, remaining_gains)
        ]
        cells = np.concatenate(
            [
                slot * len(doc_ids) + doc_indices
                for slot, doc_indices in enumerate(candidates)
            ]
        )
        accumulators = {
            "cells": [cells.tobytes()],
            "scores": [scores.ravel()[cells].tobytes()],
        }
        return pa.table(
            {name: accumulators.get(name, bundle[name]) for name in bundle.column_names}
        )

    def _contenders(
        self, scores: np.ndarray, remaining_gain: int, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the document indices to keep for one item. A pruned document may reappear, but only below its true score."""
        indices = np.flatnonzero(scores)
        if len(indices) > self.k:
            indices = indices[
                scores[indices] + remaining_gain
                >= np.partition(scores[indices], -self.k)[-self.k]
            ]
        return (
            indices
            if remaining_gain
            else indices[np.lexsort((doc_ids[indices], -scores[indices]))[: self.k]]
        )

    def _hits(self, bundle: dict) -> pa.RecordBatch:
        slots, doc_indices = np.divmod(
            np.frombuffer(bundle["cells"], np.int64), len(bundle["doc_ids"])
        )
        hits = {
            "item_no": bundle["bundle"] * self.bundle_items + slots,
            "doc_id": np.array(bundle["doc_ids"], np.int64)[doc_indices],
            "score": np.frombuffer(bundle["scores"], np.int64),
        }
        return pa.record_batch(hits)
