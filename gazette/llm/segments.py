"""Per-task top-k search: prune pairs with coarse-to-fine segment statistics, then score the rest exactly.

When two vectors are split into segments of ``n`` components, their squared distance is at least the sum over
all segments of ``n * (difference of means ** 2 + difference of standard deviations ** 2)``. Shorter segments give
a tighter bound. Since ``2 * q.x = |q|**2 + |x|**2 - distance**2``, this gives an upper bound on the score. A
candidate is pruned if its bound cannot beat the query's threshold (``bar``), the k-th highest score so far.
"""

from math import sumprod

import numpy as np
import pyarrow as pa

from gazette.llm.arrays import expand_ranges, lengths_to_offsets, lengths_to_segment_ids

# Scores that overflow 64 bits are clamped to this magnitude, preserving their sign.
OVERFLOW_SCORE = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min

# Bounds are widened by this fraction of the product of the two norms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9

# Queries and candidates are compared in tiles, and the query thresholds are updated after each tile.
_TILE_QUERIES, _TILE_CANDIDATES = 256, 256

# Conservative limit below which doubles represent every integer exactly.
_EXACT_DOUBLE_LIMIT = 2.0**52


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``dim`` components."""
    lengths = vectors.value_lengths().to_numpy()
    n_used = np.minimum(lengths, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < n_used[:, None]] = vectors.flatten().to_numpy()[
        expand_ranges(lengths_to_offsets(lengths)[:-1], n_used)
    ]
    return matrix


def segment_lengths(dim: int) -> list[int]:
    """Return the segment lengths from coarse to fine. The finest produces half as many statistics as components."""
    lengths = [4]
    while 4 * lengths[0] < dim:
        lengths.insert(0, 4 * lengths[0])
    return lengths


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled so that row distances lower-bound vector distances.

    The rows preserve the vector norms, so their inner products are upper bounds on the scores.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def search_block(queries: pa.Table, candidates: pa.Table, k: int, dim: int) -> pa.Table:
    """Return ``query_id, vec_id, score`` for up to ``k`` candidates per query that beat its ``bar, bar_id`` threshold.

    Candidates with large norms tend to score high, so they are processed first to raise the thresholds early.
    """
    results = [
        pa.table(dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64)))
    ]
    if len(queries) and len(candidates):
        collectors = [
            _TopKCandidates(queries[i : i + _TILE_QUERIES], k, dim)
            for i in range(0, len(queries), _TILE_QUERIES)
        ]
        ids = candidates["id"].to_numpy()
        vectors = as_matrix(candidates["components"].combine_chunks(), dim)
        for indices in _tile_by_descending_norm(vectors):
            tile = _Tile(ids[indices], vectors[indices])
            for collector in collectors:
                collector.challenge(tile)
        results += [collector.table() for collector in collectors]
    return pa.concat_tables(results)


def _tile_by_descending_norm(vectors: np.ndarray) -> list[np.ndarray]:
    """Split row indices into tiles by descending norm. The first tile samples all norms to seed every query's threshold."""
    order = np.argsort(-np.linalg.norm(vectors, axis=1))
    is_seed = np.arange(len(order)) % -(-len(order) // _TILE_CANDIDATES) == 0
    remaining = order[~is_seed]
    return [
        order[is_seed],
        *(
            remaining[i : i + _TILE_CANDIDATES]
            for i in range(0, len(remaining), _TILE_CANDIDATES)
        ),
    ]


class _Tile:
    """A batch of vectors with segment statistics at every resolution. An extra column adds the rounding tolerance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        tolerance = np.sqrt(ROUNDING_TOLERANCE) * self.lengths[:, None]
        self.statistics = [
            np.hstack([segment_statistics(vectors, length), tolerance])
            for length in segment_lengths(vectors.shape[1])
        ]


class _TopKCandidates:
    """Running top k candidates for a tile of queries. Unfilled slots hold the query's initial threshold."""

    def __init__(self, rows: pa.Table, k: int, dim: int):
        self._queries = _Tile(
            rows["id"].to_numpy(), as_matrix(rows["components"].combine_chunks(), dim)
        )
        self._bars, self._bar_ids = (
            rows[name].to_numpy()[:, None] for name in ("bar", "bar_id")
        )
        self._scores, self._ids = np.tile(self._bars, k), np.tile(self._bar_ids, k)

    def challenge(self, tile: _Tile) -> None:
        rows, columns = self._survivors(tile)
        scores = _exact_scores(self._queries, tile, rows, columns)
        ids = tile.ids[columns]
        thresholds = self._scores[rows, -1]
        is_better = (scores > thresholds) | (scores == thresholds) & (
            ids < self._ids[rows, -1]
        )
        self._merge(rows[is_better], ids[is_better], scores[is_better])

    def table(self) -> pa.Table:
        is_filled = (self._scores != self._bars) | (self._ids != self._bar_ids)
        query_ids = np.repeat(self._queries.ids, is_filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[is_filled],
                "score": self._scores[is_filled],
            }
        )

    def _survivors(self, tile: _Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs not pruned at any resolution. Each resolution skips vectors with no remaining pairs."""
        thresholds = np.where(
            self._scores[:, -1:] == NO_SCORE, -np.inf, self._scores[:, -1:]
        )
        min_scores = thresholds + (tile.ids > self._ids[:, -1:])
        mask = self._queries.ids[:, None] != tile.ids
        rows = np.arange(mask.shape[0])
        columns = np.arange(mask.shape[1])
        for query_stats, candidate_stats in zip(
            self._queries.statistics, tile.statistics
        ):
            mask &= ~(query_stats[rows] @ candidate_stats[columns].T < min_scores)
            active_rows = mask.any(axis=1)
            active_columns = mask.any(axis=0)
            if not (active_rows.all() and active_columns.all()):
                subgrid = np.ix_(active_rows, active_columns)
                rows = rows[active_rows]
                columns = columns[active_columns]
                min_scores = min_scores[subgrid]
                mask = mask[subgrid]
        active_rows, active_columns = np.nonzero(mask)
        return rows[active_rows], columns[active_columns]

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows, n_new = np.unique(rows, return_counts=True)
        k = self._scores.shape[1]
        groups = np.concatenate(
            [np.repeat(np.arange(len(updated_rows)), k), lengths_to_segment_ids(n_new)]
        )
        ids = np.append(self._ids[updated_rows], ids)
        scores = np.append(self._scores[updated_rows], scores)
        top_k = np.lexsort((ids, ~scores, groups))[
            lengths_to_offsets(n_new + k)[:-1, None] + np.arange(k)
        ]
        self._ids[updated_rows], self._scores[updated_rows] = ids[top_k], scores[top_k]


def _exact_scores(
    queries: _Tile, tile: _Tile, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Score the given pairs, using doubles where the norms guarantee an exact result and Python integers otherwise."""
    if 16 * len(rows) > len(queries.ids) * len(tile.ids):
        products = (queries.vectors @ tile.vectors.T)[rows, columns]
    else:
        products = np.einsum("ij,ij->i", queries.vectors[rows], tile.vectors[columns])
    is_exact = queries.lengths[rows] * tile.lengths[columns] < _EXACT_DOUBLE_LIMIT
    scores = np.where(is_exact, products, 0).astype(np.int64)
    for pair in np.flatnonzero(~is_exact):
        score = sumprod(
            map(int, queries.vectors[rows[pair]]), map(int, tile.vectors[columns[pair]])
        )
        scores[pair] = max(-OVERFLOW_SCORE, min(score, OVERFLOW_SCORE))
    return scores
