"""Tests comparing pruned vector search with brute-force scoring on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gazette.llm import jobs, search, segments
from gazette.llm.search import BLOCK_VALUES, quantize, top_inner_products
from gazette.llm.segments import (
    NO_SCORE,
    search_block,
    segment_lengths,
    segment_statistics,
)
from tests.llm.made_up import table
from tests.support.compare import read_table, to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def top_k_by_brute_force(
    vectors: dict[int, list[int]], query_stride: int, k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def quantized(rows) -> dict[int, list[int]]:
    return {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}


@pytest.mark.parametrize(
    "block_values", [BLOCK_VALUES, 3_000], ids=["several tiles", "many blocks"]
)
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, block_values):
    rng = np.random.default_rng(14)
    vectors = (rng.integers(-8, 8, (2_600, 11)) / 32).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    valid_rows = list(
        enumerate(
            [*vectors, [], [0.0] * 11, [-0.5, 3e4], [0.25] * 40, [2.0**45, 0.25]], -100
        )
    )
    invalid_rows = [
        (3_000, None),
        (3_050, [1.0, None]),
        (3_100, [math.nan]),
        (3_150, [-math.inf]),
    ]
    embeddings_df = table(
        spark,
        [*valid_rows, valid_rows[0], *invalid_rows, (None, [9.0])],
        EMBEDDING_SCHEMA,
        clashing="vector score rank",
    )
    candidates_df = quantize(embeddings_df, 64)
    result_df = top_inner_products(
        candidates_df.filter("vec_id % 50 = 0"), candidates_df, 5, block_values
    )
    assert to_sorted_tuples(result_df) == top_k_by_brute_force(
        quantized(valid_rows), 50, 5
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-2.0]), (2, [-2.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = quantize(table(spark, rows, EMBEDDING_SCHEMA), 64)
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == top_k_by_brute_force(quantized(rows), 1, 20)


def test_finer_segments_give_tighter_lower_bounds_on_distances():
    a, b = np.random.default_rng(15).integers(-50, 50, (2, 200, 70))
    bounds = [
        np.linalg.norm(
            segment_statistics(a, length) - segment_statistics(b, length), axis=1
        )
        for length in segment_lengths(70)
    ]
    assert (np.diff([*bounds, np.linalg.norm(a - b, axis=1)], axis=0) > -1e-9).all()


@pytest.mark.parametrize(
    "rows",
    [
        [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [4e7, 0.0]), (20, [0.0, 4e7])],
        [
            (0, [2.0**100, 2.0**100, 1.0]),
            (1, [2.0**100, -(2.0**100), 0.5]),
            (2, [0.0, 0.0, 0.25]),
        ],
        [(0, [2.0**24, 1 / 64]), (1, [2.0**24, 1 / 64]), (2, [2.0**24, 3 / 64])],
    ],
    ids=[
        "long vectors",
        "huge terms that cancel",
        "scores that doubles cannot tell apart",
    ],
)
def test_all_finite_vectors_are_included_and_scored_exactly(spark, rows):
    vectors_df = quantize(table(spark, rows, EMBEDDING_SCHEMA), 64)
    result_df = top_inner_products(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)
    assert to_sorted_tuples(result_df) == top_k_by_brute_force(quantized(rows), 20, 20)


def test_overflow_raises_only_for_returned_scores(spark):
    vectors_df = quantize(
        table(spark, [(0, [1.0]), (1, [2.0]), (2, [-1e30])], EMBEDDING_SCHEMA), 64
    )
    assert to_sorted_tuples(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 1)
    ) == [(0, 1, 1, 8_192)]
    with pytest.raises(Exception, match="does not fit"):
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 2)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(16)
    return rng.integers(-40, 40, (20, 64))[rng.integers(0, 20, count)] + rng.integers(
        -4, 4, (count, 64)
    )


def test_pruning_skips_exact_scoring_for_most_clustered_vector_pairs(monkeypatch):
    vectors = generate_clustered_vectors(20_000)
    block = pa.table(
        {"id": np.arange(len(vectors)), "components": vectors.astype(float).tolist()}
    )
    pair_counts = []
    original_exact_scores = segments._exact_scores
    monkeypatch.setattr(
        segments,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[-1])) or original_exact_scores(*args),
    )
    search_block(
        block[:50]
        .append_column("bar", [[NO_SCORE] * 50])
        .append_column("bar_id", [[0] * 50]),
        block,
        10,
        64,
    )
    assert 0 < sum(pair_counts) < 0.15 * 50 * len(vectors)


def test_queries_skip_most_blocks_of_clustered_vectors(spark, monkeypatch):
    vectors = generate_clustered_vectors(4_000)
    probe_counts = []
    original_meet = search._BatchedSearch.meet
    monkeypatch.setattr(
        search._BatchedSearch,
        "meet",
        lambda self, df: probe_counts.append(df.count()) or original_meet(self, df),
    )
    vectors_df = table(
        spark,
        list(enumerate(vectors.astype(float).tolist())),
        "vec_id long, vector array<double>",
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 200 = 0"), vectors_df, 5, block_values=64 * 40
    )
    assert to_sorted_tuples(result_df) == top_k_by_brute_force(
        dict(enumerate(vectors.tolist())), 200, 5
    )
    assert sum(probe_counts) < 0.25 * 20 * len(vectors) / 40


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = quantized(
        (row["vec_id"], row["embedding"])
        for row in read_table(sample_dir, "embeddings")
    )
    assert to_sorted_tuples(
        jobs.nearest_vectors(spark, sample_dir)
    ) == top_k_by_brute_force(vectors, 20, 20)
