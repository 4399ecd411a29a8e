"""Exact Jaccard similarity self-join of documents on word shingles, using metric-space partitioning.

Each document is represented by its set of ``shingle_words``-word shingles. Words are split on ASCII whitespace,
with A to Z lowercased. A shorter text is one shingle. Null or blank text has an empty set and no links.
Two documents are linked if intersection over union is at least ``threshold``, using integer arithmetic.
Rows with a null id are dropped, and rows with the same id count as one document, using their largest set.
Shingles are compared by 64-bit hashes. Only the ``doc_id`` and ``text`` columns are read.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.components import connected_components, local_components
from gazette.llm.frames import ScratchSpace, left_join_as_struct, scratch_space
from gazette.llm.shingles import Sets, ShingledCorpus, min_overlap, shingle_corpus
from gazette.llm.voronoi import (
    RANK_COLUMNS,
    MAX_REGION_LOAD,
    BallGuarantee,
    build_voronoi_regions,
)
from gazette.operators.skew import with_running_sums
from gazette.workspace import write_with_metrics

# Chunk size for a region's left members. Each chunk is compared only with lower-ranked right members.
_SETS_PER_CHUNK = 512


class SimilarPairs(NamedTuple):
    """``pairs`` has ``doc_id < other_id, similarity`` for every link between representatives of distinct shingle sets.

    ``membership`` has ``doc_id, n_shingles`` and ``representative``, the smallest id with the same shingle set.
    """

    pairs: DataFrame
    membership: DataFrame


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    max_region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, n_links`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of other
    documents directly linked to this one. If ``count_links`` is false, that column is omitted, and comparisons
    within a large near-duplicate cluster can be skipped once its members are known to be connected.
    """
    min_similarity = _to_fraction(threshold)
    guarantee = BallGuarantee.LINKED if count_links else BallGuarantee.CONNECTED
    with scratch_space(docs.sparkSession) as scratch:
        corpus = shingle_corpus(docs, shingle_words, min_similarity, scratch)
        regions = build_voronoi_regions(
            corpus.sets, min_similarity, guarantee, scratch, max_region_load
        )
        region_summary = (
            regions.to_join.join(corpus.sets.drop("digest"), "doc_id")
            .groupBy("region")
            .applyInArrow(
                lambda members: _summarize_links(members, min_similarity),
                "doc_id long, anchor long, matches long",
            )
        )
        ball_summary = _summarize_balls(
            regions.balls, corpus.sets, count_links, scratch
        )
        link_summary = scratch.stage(region_summary.union(ball_summary), "links")
        roots = connected_components(
            link_summary.select("doc_id", "anchor"), scratch
        ).toDF("doc_id", "root")
        match_counts = link_summary.groupBy("doc_id").agg(
            F.sum("matches").alias("matches")
        )
        set_results = corpus.sets.join(match_counts, "doc_id", "left").join(
            roots, "doc_id", "left"
        )
        n_links = (F.zeroifnull("matches") + F.col("copies") - 1).alias("n_links")
        set_results = set_results.select(
            "digest", F.coalesce("root", "doc_id").alias("root"), n_links
        )
        groups = _expand_to_documents(corpus, set_results).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return scratch.keep(
            groups if count_links else groups.drop("n_links"), "jaccard-groups"
        )


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_region_load: int = MAX_REGION_LOAD,
) -> SimilarPairs:
    """Return the similar pairs. Unlike ``jaccard_groups``, the output is quadratic in near-duplicate cluster size."""
    min_similarity = _to_fraction(threshold)
    with scratch_space(docs.sparkSession) as scratch:
        corpus = shingle_corpus(docs, shingle_words, min_similarity, scratch)
        pairs = (
            build_voronoi_regions(
                corpus.sets,
                min_similarity,
                BallGuarantee.NONE,
                scratch,
                max_region_load,
            )
            .to_join.join(corpus.sets.drop("digest"), "doc_id")
            .groupBy("region")
            .applyInArrow(
                lambda members: _build_pairs_table(members, min_similarity),
                "doc_id long, other_id long, similarity double",
            )
        )
        membership = _expand_to_documents(
            corpus,
            corpus.sets.select("digest", F.col("doc_id").alias("representative")),
        )
        membership = membership.withColumn(
            "representative", F.coalesce("representative", "doc_id")
        )
        return SimilarPairs(
            scratch.keep(pairs, "jaccard-pairs"),
            scratch.keep(membership, "jaccard-membership"),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, plus rows with a null id. All columns are preserved."""
    groups = jaccard_groups(docs, shingle_words, threshold, count_links=False)
    joined_df, duplicate_col = left_join_as_struct(
        docs,
        groups.filter("doc_id != component_id").select("doc_id"),
        doc_id=F.col("doc_id"),
    )
    deduplicated_df = joined_df.filter(F.isnull(duplicate_col)).drop(duplicate_col)
    has_id = F.isnotnull("doc_id")
    if docs.filter(has_id).count() == groups.count():
        return deduplicated_df
    # Some ids are duplicated. Keep the row with the longest text for each id.
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    return (
        deduplicated_df.filter(has_id)
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
        .union(deduplicated_df.filter(~has_id))
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0.001 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.001 and 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _expand_to_documents(corpus: ShingledCorpus, set_results: DataFrame) -> DataFrame:
    """Join per-set results back to their documents. The many rows with a null digest bypass the join."""
    documents = corpus.documents.withColumnRenamed("size", "n_shingles")
    null_digest_docs = documents.filter(F.isnull("digest"))
    return (
        documents.join(set_results, "digest")
        .unionByName(null_digest_docs, allowMissingColumns=True)
        .drop("digest")
    )


def _summarize_balls(
    balls: DataFrame, sets: DataFrame, count_links: bool, scratch: ScratchSpace
) -> DataFrame:
    """Compute the equivalent of ``_summarize_links`` for regions in which every pair is linked."""
    members = balls.join(sets.select("doc_id", "copies"), "doc_id")
    is_left, is_right = (F.col(side).cast("long") for side in ("left", "right"))
    left_copies = is_left * F.col("copies")
    right_copies = is_right * F.col("copies")
    match_count = F.lit(0)
    region_totals = members.groupBy("region").agg(
        F.min("doc_id").alias("anchor"),
        F.sum(left_copies).alias("all_lefts"),
        F.count("*").alias("size"),
    )
    region_totals, max_region_size = write_with_metrics(
        scratch.stage, region_totals, "balls", F.zeroifnull(F.max("size"))
    )
    if count_links:
        members = with_running_sums(
            members,
            ["region"],
            RANK_COLUMNS,
            max_region_size,
            lefts=left_copies,
            rights=right_copies,
        )
        match_count = is_left * (F.col("rights") - right_copies) + is_right * (
            F.col("all_lefts") - F.col("lefts")
        )
    return members.join(region_totals, "region").select("doc_id", "anchor", match_count)


def _iter_link_chunks(members: pa.Table, threshold: Fraction) -> Iterator[np.ndarray]:
    order = np.lexsort(
        [members[name].to_numpy() for name in reversed(RANK_COLUMNS)]
    ).astype(np.int32)
    left_ranks, right_ranks = (
        np.flatnonzero(members[side].to_numpy()[order]) for side in ("left", "right")
    )
    for start in range(0, len(left_ranks), _SETS_PER_CHUNK):
        left_chunk = left_ranks[start : start + _SETS_PER_CHUNK]
        if len(right_candidates := right_ranks[right_ranks < left_chunk[-1]]):
            left_sets = Sets(members.take(order[left_chunk]))
            right_sets = Sets(members.take(order[right_candidates]))
            overlaps = left_sets.overlaps(right_sets)
            is_linked = overlaps >= min_overlap(
                left_sets.sizes[:, None] + right_sets.sizes - overlaps, threshold
            )
            rows, columns = np.nonzero(
                is_linked & (right_candidates < left_chunk[:, None])
            )
            yield np.stack(
                [
                    order[left_chunk][rows],
                    order[right_candidates][columns],
                    overlaps[rows, columns],
                ]
            )


def _find_links(members: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return the left index, right index and shingle intersection size of each link in a region."""
    return np.hstack(
        [np.empty((3, 0), np.int32), *_iter_link_chunks(members, threshold)]
    )


def _summarize_links(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Aggregate links to one row per linked member, with the smallest id in its local component and its match count."""
    members = members.sort_by("doc_id")
    left, right, _ = _find_links(members, threshold)
    doc_ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    anchors = doc_ids[local_components(len(doc_ids), left, right)]
    match_counts = np.bincount(left, copies[right], len(doc_ids)) + np.bincount(
        right, copies[left], len(doc_ids)
    )
    return pa.table(
        {"doc_id": doc_ids, "anchor": anchors, "matches": match_counts.astype(np.int64)}
    ).filter(match_counts > 0)


def _build_pairs_table(members: pa.Table, threshold: Fraction) -> pa.Table:
    left, right, overlaps = _find_links(members, threshold)
    sizes = members["size"].to_numpy()
    pair_doc_ids = members["doc_id"].to_numpy()[np.stack([left, right])]
    similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
    return pa.table(
        {
            "doc_id": pair_doc_ids.min(axis=0),
            "other_id": pair_doc_ids.max(axis=0),
            "similarity": similarity,
        }
    )
