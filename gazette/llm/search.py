"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

``gazette.llm.segments`` searches a single block of candidates. Its bounds only prune well against a high score
threshold (``bar``), so similar vectors are clustered into cells around pivots and the search runs in two passes.
The first probes one block of each query's highest-scoring cell to set its threshold. The second probes the
remaining blocks, skipping cells that cannot reach that threshold. Blocks are replicated only for the queries
that probe them.
"""

from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.arrays import lengths_to_offsets
from gazette.llm.frames import (
    ScratchSpace,
    with_struct_fields,
    scratch_space,
    estimate_num_tasks,
)
from gazette.llm.segments import (
    NO_SCORE,
    OVERFLOW_SCORE,
    ROUNDING_TOLERANCE,
    as_matrix,
    search_block,
)
from gazette.workspace import write_with_metrics

# Maximum number of vector components per side (queries or candidates) of a task, and across all pivots.
BLOCK_VALUES = 4_000_000
PIVOT_VALUES = 1 << 16

_MAX_PIVOTS = 1_024
_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_COGROUP_KEY = ["cell", "part", "party"]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)`` and return ``vec_id, vector``.

    The quantized values are stored as doubles, which represent them exactly at any magnitude. Rows are dropped
    only if the id or vector is null, or if the vector has a null or non-finite component.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_embeddings = embeddings.filter(
        F.isnotnull("vec_id") & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_component).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query, as ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by ascending id, and self-matches
    are excluded. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Scores are exact for vectors of any size; an error is raised only if a returned score overflows 64 bits.
    """
    with scratch_space(queries.sparkSession) as scratch:
        queries, n_queries, query_dim = _deduplicate_vectors(queries, scratch)
        candidates, n_candidates, candidate_dim = _deduplicate_vectors(
            candidates, scratch
        )
        if not (n_queries and n_candidates):
            return _select_top_k(
                queries.sparkSession.createDataFrame([], _SCORES_SCHEMA), k
            )
        # Components beyond the other side's maximum dimension do not contribute to any score.
        dim = max(1, min(query_dim, candidate_dim))
        index = _CellIndex(
            candidates, n_candidates, dim, max(1, block_values // dim), scratch
        )
        search = _BatchedSearch(
            index, k, dim, ceil(n_queries * (dim + 4 * k) / block_values)
        )

        queries = scratch.stage(
            queries.withColumn("home", index.most_promising()), "queries"
        )
        initial_part = F.pmod(F.xxhash64("id"), index.n_parts("home"))
        defaults = {
            "bar": F.lit(NO_SCORE).cast("long"),
            "bar_id": F.lit(0).cast("long"),
        }
        first_pass = search.meet(
            queries.withColumns(
                {"cell": F.col("home"), "part": initial_part} | defaults
            )
        )
        first_pass = scratch.stage(_select_top_k(first_pass, k), "first-pass")

        thresholds = (
            first_pass.filter(F.col("rank") == k)
            .select("query_id", "score", "vec_id")
            .toDF("id", *defaults)
        )
        bounded_queries = queries.join(thresholds, "id", "left").withColumns(
            {c: F.coalesce(c, defaults[c]) for c in defaults}
        )
        bounded_queries = scratch.stage(
            bounded_queries.withColumn("cells", index.within_reach()), "routes"
        )
        probes = bounded_queries.withColumn("cell", F.explode("cells"))
        probes = probes.withColumn(
            "part", F.explode(F.sequence(F.lit(0), index.n_parts("cell") - 1))
        )
        second_pass = search.meet(
            probes.filter(
                (F.col("cell") != F.col("home")) | (F.col("part") != initial_part)
            )
        )

        error_message = F.format_string(
            "The score of %d for the query %d does not fit 64 bits.",
            "vec_id",
            "query_id",
        )
        score = F.when(F.abs("score") < OVERFLOW_SCORE, F.col("score")).otherwise(
            F.raise_error(error_message)
        )
        return scratch.keep(
            _select_top_k(first_pass.drop("rank").union(second_pass), k).withColumn(
                "score", score
            ),
            "nearest",
        )


def _deduplicate_vectors(
    df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int, int]:
    """Deduplicate by id and return the ``id, components`` rows, the row count and the maximum dimension."""
    vectors = df.groupBy(F.col("vec_id").alias("id")).agg(
        F.max("vector").cast("array<double>").alias("components")
    )
    return write_with_metrics(
        scratch.stage,
        vectors,
        "vectors",
        F.count("*"),
        F.zeroifnull(F.max(F.size("components"))),
    )


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _CellIndex:
    """Candidates partitioned into ``blocks`` by nearest pivot (``cell``). Large cells are split into several parts.

    The pivots are a bounded sample of the candidates. They affect performance but never the results.
    """

    def __init__(
        self,
        candidates: DataFrame,
        count: int,
        dim: int,
        block_rows: int,
        scratch: ScratchSpace,
    ):
        n_pivots = min(
            max(2 * count // block_rows, isqrt(count) // 8),
            _MAX_PIVOTS,
            PIVOT_VALUES // dim,
        )
        sample = (
            candidates.sort(F.xxhash64(F.lit("pivot"), "id"))
            .limit(max(1, n_pivots))
            .toArrow()
        )
        self._pivots = pivots = as_matrix(sample["components"].combine_chunks(), dim)

        def assign_cells(components: pa.Array) -> pa.Array:
            vectors = as_matrix(components, dim)
            cells = (2 * vectors @ pivots.T - (pivots**2).sum(axis=1)).argmax(axis=1)
            distances = np.linalg.norm(vectors - pivots[cells], axis=1)
            return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

        assignments = with_struct_fields(
            candidates,
            F.arrow_udf(assign_cells, "cell long, distance double")("components"),
        )
        assignments = scratch.stage(assignments, "cells")
        self._radii = np.zeros(len(pivots))
        self._parts = np.zeros(len(pivots), np.int64)
        for cell, radius, size in (
            assignments.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
        ):
            self._radii[cell], self._parts[cell] = radius, ceil(size / block_rows)
        self.n_blocks = int(self._parts.sum())
        self.blocks = assignments.withColumn(
            "part", F.pmod(F.xxhash64("id"), self.n_parts("cell"))
        )

    def n_parts(self, cell_col: str) -> Column:
        return F.from_json(F.lit(str(self._parts.tolist())), "array<bigint>")[
            F.col(cell_col)
        ]

    def most_promising(self) -> Column:
        """Return the non-empty cell whose pivot scores highest for each query."""
        non_empty_cells = np.flatnonzero(self._parts)
        pivots = self._pivots[non_empty_cells]

        def select_best_cell(components: pa.Array) -> pa.Array:
            return pa.array(
                non_empty_cells[
                    (as_matrix(components, pivots.shape[1]) @ pivots.T).argmax(axis=1)
                ]
            )

        return F.arrow_udf(select_best_cell, "long")("components")

    def within_reach(self) -> Column:
        """Return the cells whose score upper bound (pivot score + query norm * radius) reaches each query's threshold."""
        pivots = self._pivots
        is_non_empty = self._parts > 0
        radii = self._radii + ROUNDING_TOLERANCE * (
            self._radii + np.linalg.norm(pivots, axis=1)
        )

        def select_candidate_cells(
            components: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            vectors = as_matrix(components, pivots.shape[1])
            thresholds = thresholds.to_numpy()[:, None]
            upper_bounds = (
                vectors @ pivots.T
                + np.linalg.norm(vectors, axis=1, keepdims=True) * radii
            )
            mask = is_non_empty & (
                (thresholds == NO_SCORE) | ~(upper_bounds < thresholds)
            )
            return pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(mask.sum(axis=1)), pa.int32()),
                np.nonzero(mask)[1],
            )

        return F.arrow_udf(select_candidate_cells, "array<long>")("components", "bar")


@dataclass(frozen=True)
class _BatchedSearch:
    """Splits queries into ``n_parties`` batches of bounded size. Each batch-block pair is searched in one task."""

    cells: _CellIndex
    k: int
    width: int
    n_parties: int

    def meet(self, probes: DataFrame) -> DataFrame:
        """Return each query's top k candidates from every block it probes."""
        k = self.k
        dim = self.width
        n_tasks = estimate_num_tasks(probes, self.cells.n_blocks * self.n_parties, 4)

        def group_by_key(df: DataFrame, *extra_cols: str):
            projected = df.select(
                *(
                    F.col(name).alias(name)
                    for name in (*_COGROUP_KEY, "id", "components", *extra_cols)
                )
            )
            return projected.repartition(n_tasks, *_COGROUP_KEY).groupBy(*_COGROUP_KEY)

        probes = probes.withColumn(
            "party", F.pmod(F.xxhash64(F.lit("party"), "id"), F.lit(self.n_parties))
        )
        probed_blocks = self.cells.blocks.join(
            probes.select(*_COGROUP_KEY).distinct(), ["cell", "part"]
        )
        cogrouped = group_by_key(probes, "bar", "bar_id").cogroup(
            group_by_key(probed_blocks)
        )
        return cogrouped.applyInArrow(
            lambda queries, candidates: search_block(queries, candidates, k, dim),
            _SCORES_SCHEMA,
        )
