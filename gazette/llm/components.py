"""Distributed connected components, computed without collecting the graph to the driver."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.frames import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a smaller one in the two-column edge list ``edges``.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to their roots.
    Two iterations at least halve the node count. Neighbours are aggregated, never collected, so high-degree
    nodes are safe.
    """
    forests = []
    while not (edges := scratch.stage(_orient_edges(edges), "edges")).isEmpty():
        parents = scratch.stage(
            edges.groupBy("node").agg(F.min("root").alias("root")), "parents"
        )
        forests.append(roots := _flattened(parents, scratch))
        edges = _relabel_with_roots(
            _relabel_with_roots(edges, "node", roots), "root", roots
        )
    if len(forests) < 2:
        return forests[0] if forests else edges
    return _flattened(reduce(DataFrame.union, forests), scratch)


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the smallest node in its component, locally within a task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _relabel_with_roots(edges: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = edges.join(roots.toDF(column, "higher"), column, "left")
    return joined.withColumn(column, F.coalesce("higher", column)).select(
        "node", "root"
    )


def _flattened(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve every node to its root by pointer jumping, which halves the tree depth on each iteration."""
    while True:
        df = parents.join(parents.toDF("root", "higher"), "root", "left")
        updated = df.select(
            "node",
            F.coalesce("higher", "root").alias("root"),
            F.isnotnull("higher").alias("moved"),
        )
        updated = scratch.stage(updated, "parents")
        parents = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return parents
