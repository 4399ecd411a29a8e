"""Partition a Jaccard similarity self-join into regions that each fit in one task, without losing any similar pair.

Distances are computed over the sets' shared shingles. A set's ``radius`` is the maximum distance to a match with no
more slack, which for a weak near-duplicate is far less than the threshold allows. Sets are ranked by radius and id, and
each pair is searched only from its higher-ranked side. So a region pairs ``left`` members with lower-ranked ``right`` ones.

To split a region, pivots are sampled from its side with more load (``host`` rows). Each host is assigned to the Voronoi
cell of one pivot. Each member of the other side (``guest`` rows) is replicated to all cells in its window: those where
the triangle inequality allows a host within the radius. So each similar pair is found in exactly one cell. Cells that
still exceed the load limit are split recursively.

Shingle sets need three additions, none of which loses a pair:

- Unrelated sets are all at distance 1 and near-duplicates all near 0, so their pivots are mostly tied. Such a host may
  use any pivot within a tolerance of its nearest, which keeps cells balanced; windows widen by the tolerance.
- The triangle inequality cannot prune between tied pivots. So a prefix filter also skips each cell in which no
  host has one of the guest's rarest shingles.
- Hosts very near their pivot form the cell's core, the others its rim. A guest within the same bound is linked to the
  whole core without comparisons. Such a ball lets a huge cluster of near-duplicates be processed in linear time.
"""

from collections.abc import Iterator
from enum import Enum
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.frames import ScratchSpace
from gazette.llm.shingles import Sets, slack, slack_unit
from gazette.llm.words import hash_pairs

# Maximum load on one side of a leaf region. A set's load is its shared shingle count plus SET_LOAD,
# which bounds both the bytes and the number of pairs in a task.
MAX_REGION_LOAD = 1_000_000
SET_LOAD = 500

# A split samples enough pivots to target half the maximum load per cell, within these limits.
_LEAST_ROOT_PIVOTS, _MOST_PIVOTS = 32, 252

# Each pivot has three subregions. A set of subregions is a list of bitmasks, each of which covers 21 pivots.
_RIM, _CORE, _BALL = range(3)
_MASK_BITS = 63

# A set farther than this from all pivots is treated as unrelated to them.
_UNRELATED_THRESHOLD = 0.9
_ROUNDING_TOLERANCE = 1e-9

RANK_COLUMNS = ["radius", "doc_id"]

_ASSIGNMENT_SCHEMA = """region string, doc_id long, radius double, load long, split_left boolean,
    hosts array<long>, visits array<long>, rarest array<long>"""


class BallGuarantee(Enum):
    """The guarantee that holds for a ball's members. A weaker guarantee admits more sets into a ball."""

    NONE = "there are no balls"
    LINKED = "each is within its own slack of the pivot, so any two link"
    CONNECTED = "each links with the pivot"


class Regions(NamedTuple):
    """Members of the regions to compare and of the balls, each as ``region, doc_id, radius, left, right``."""

    to_join: DataFrame
    balls: DataFrame


def build_voronoi_regions(
    sets: DataFrame,
    threshold: Fraction,
    guarantee: BallGuarantee,
    scratch: ScratchSpace,
    max_region_load: int = MAX_REGION_LOAD,
) -> Regions:
    """Split ``sets`` recursively until no side of a region exceeds ``max_region_load``, unless it is a single set."""
    members = reduce(
        DataFrame.unionByName,
        _iter_leaf_regions(sets, threshold, guarantee, scratch, max_region_load),
    )
    columns = ["region", "doc_id", "radius", "left", "right"]
    return Regions(
        members.filter("not ball").select(columns),
        members.filter("ball").select(columns),
    )


def _iter_leaf_regions(
    sets: DataFrame,
    threshold: Fraction,
    guarantee: BallGuarantee,
    scratch: ScratchSpace,
    max_region_load: int,
) -> Iterator[DataFrame]:
    set_slack = slack(F.col("size"), F.col("n_shared"), threshold)
    radius = F.least(
        2 * set_slack / (slack_unit(threshold) * F.col("n_shared")),
        F.lit(float(1 - threshold)),
    )
    root_columns = {
        "region": F.lit(""),
        "radius": radius,
        "left": set_slack >= 0,
        "right": F.lit(True),
        "ball": F.lit(False),
    }
    to_split = sets.withColumns(root_columns | {"load": F.col("n_shared") + SET_LOAD})
    if not (root_split := _plan_splits(to_split, max_region_load).first()):
        yield to_split.limit(0)
        return
    to_split = to_split.withColumns(
        {name: F.lit(value) for name, value in root_split.asDict().items()}
    )
    while True:
        assignments = scratch.stage(
            _assign_to_pivots(to_split, sets, threshold, guarantee, scratch), "placed"
        )
        members = scratch.stage(
            _split_into_subregions(_apply_prefix_filter(assignments, scratch)),
            "members",
        )
        splits = scratch.stage(_plan_splits(members, max_region_load), "splits")
        if splits.isEmpty():
            yield members
            return
        yield members.join(splits, "region", "left_anti")
        to_split = members.join(splits, "region")


def _plan_splits(members: DataFrame, max_region_load: int) -> DataFrame:
    """Choose the side to split, the pivot count and the task count for the root and each oversized region."""

    def splittable_load(side: str) -> Column:
        loads = F.when(F.col(side), F.col("load"))
        return (F.sum(loads) * (F.count(loads) > 1).cast("long")).alias(side)

    load_aggs = [
        splittable_load("left"),
        splittable_load("right"),
        F.sum("load").alias("load"),
        F.avg("load").alias("mean"),
    ]
    max_radius = F.max(F.when(F.col("left"), F.col("radius"))).alias("widest")
    region_stats = (
        members.filter("not ball")
        .groupBy("region")
        .agg(*load_aggs, max_radius)
        .dropna()
    )
    larger_side_load = F.greatest("left", "right")
    is_root = F.col("region") == ""
    target_pivots = F.greatest(
        F.ceil(2 * larger_side_load / max_region_load),
        F.when(is_root, _LEAST_ROOT_PIVOTS),
    )
    pivot_limit = F.greatest(F.floor(max_region_load / F.col("mean")), F.lit(2))
    return region_stats.filter(is_root | (larger_side_load > max_region_load)).select(
        "region",
        "widest",
        (F.col("left") > F.col("right")).alias("split_left"),
        F.least(target_pivots, pivot_limit, F.lit(_MOST_PIVOTS)).alias("n_pivots"),
        F.ceil(F.col("load") / max_region_load).alias("n_chunks"),
    )


def _assign_to_pivots(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    guarantee: BallGuarantee,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample each region's pivots and assign its members to them by distance, one chunk at a time."""

    def with_shingles(df: DataFrame, *columns: str) -> DataFrame:
        """Attach the shingle columns. Root members still have them and skip the join."""
        joined = (
            df
            if "shared" in df.columns
            else df.join(sets.select("doc_id", "size", "shared"), "doc_id")
        )
        return joined.select(
            *(
                F.col(name).alias(name)
                for name in ("region", "doc_id", "size", "shared", *columns)
            )
        )

    members = members.withColumns(
        _swap_unless_split_left(host=F.col("left"), guest=F.col("right"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("region", "doc_id"), "doc_id")
    )
    pivots = (
        members.filter("host")
        .withColumn("draw", sample_rank)
        .filter(F.col("draw") <= _MOST_PIVOTS)
    )
    pivots = scratch.stage(
        pivots.filter("draw <= n_pivots").select("region", "doc_id", "n_chunks"),
        "pivots",
    )
    pivots = with_shingles(pivots, "n_chunks")
    pivots = pivots.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks").cast("long") - 1))
    )
    chunks = with_shingles(
        members, "radius", "widest", "load", "split_left", "host", "guest", "n_chunks"
    )
    chunks = chunks.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "n_chunks"))
    cogrouped = chunks.groupBy("region", "chunk").cogroup(
        pivots.groupBy("region", "chunk")
    )
    return cogrouped.applyInArrow(
        lambda chunk, pivot_table: _place(threshold, guarantee, chunk, pivot_table),
        _ASSIGNMENT_SCHEMA,
    )


def _place(
    threshold: Fraction,
    guarantee: BallGuarantee,
    chunk: pa.Table,
    pivot_table: pa.Table,
) -> pa.Table:
    """Compute the subregions each member is assigned to as a host, and those it is replicated to as a guest."""
    if not len(chunk):
        return pa.table({})
    members = Sets(chunk)
    pivots = Sets(pivot_table.sort_by("doc_id"))
    overlaps = members.overlaps(pivots)
    n_differing = members.lengths[:, None] + pivots.lengths - 2 * overlaps
    distances = n_differing / (n_differing + overlaps)
    is_pivot = members.doc_ids[:, None] == pivots.doc_ids
    min_distance = distances.min(axis=1, keepdims=True)
    distance_threshold = float(1 - threshold)

    total_slack = members.slacks(threshold)[:, None] + (
        pivots.slacks(threshold) if guarantee is BallGuarantee.CONNECTED else 0
    )
    in_core = (n_differing <= total_slack // slack_unit(threshold)) & (
        guarantee is not BallGuarantee.NONE
    )
    in_core |= is_pivot & (guarantee is BallGuarantee.CONNECTED)
    core_radius = (
        distance_threshold
        if guarantee is BallGuarantee.CONNECTED
        else float((1 - threshold) / (1 + threshold))
    )

    def tie_tolerance(radius: np.ndarray, pivot_distance: np.ndarray) -> np.ndarray:
        """Return the tie tolerance. It is non-decreasing in both arguments, so a guest can bound that of its matches."""
        return np.where(
            pivot_distance > _UNRELATED_THRESHOLD,
            distance_threshold,
            np.where(2 * radius >= distance_threshold, radius, 0),
        )

    member_radius = chunk["radius"].to_numpy()[:, None]
    candidates = distances <= min_distance + tie_tolerance(member_radius, min_distance)
    for preferred in (candidates & in_core, is_pivot):
        candidates = np.where(
            preferred.any(axis=1, keepdims=True), preferred, candidates
        )
    is_assigned = (
        np.arange(len(pivots))
        == _break_ties(members, pivots, candidates, min_distance[:, 0])[:, None]
    )
    radius = (
        chunk["widest"].to_numpy()[:, None]
        if chunk["split_left"][0].as_py()
        else member_radius
    ) + _ROUNDING_TOLERANCE
    in_window = (
        distances
        <= min_distance + tie_tolerance(radius, min_distance + radius) + 2 * radius
    )
    near_core = in_window & ~in_core & (distances <= core_radius + radius)

    def pack_bitmasks(role: str, *subregions: np.ndarray) -> pa.Array:
        bits = (
            np.stack(subregions, axis=2).reshape(len(members), -1)
            & chunk[role].to_numpy()[:, None]
        )
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % _MASK_BITS))).reshape(
            len(members), -1, _MASK_BITS
        )
        return pa.array(list(bits @ (1 << np.arange(_MASK_BITS))))

    assignments = {
        "hosts": pack_bitmasks(
            "host", is_assigned & ~in_core, is_assigned & in_core, is_assigned & in_core
        ),
        "visits": pack_bitmasks("guest", in_window, near_core, in_core),
        "rarest": members.rarest(threshold),
    }
    return pa.table(
        {
            name: chunk[name]
            for name in ("region", "doc_id", "radius", "load", "split_left")
        }
        | assignments
    )


def _break_ties(
    members: Sets, pivots: Sets, candidates: np.ndarray, min_distance: np.ndarray
) -> np.ndarray:
    """Break pivot ties by rendezvous hashing. Unrelated sets are keyed by min-hash, so that similar ones are co-located."""
    min_hashes = np.minimum.reduceat(
        hash_pairs(members.shingles, pivots.doc_ids[:1]), members.starts
    )
    hash_keys = np.where(
        min_distance > _UNRELATED_THRESHOLD, min_hashes, members.doc_ids
    )
    scores = hash_pairs(
        np.repeat(hash_keys, len(pivots)),
        np.tile(hash_pairs(pivots.doc_ids, pivots.sizes), len(members)),
    )
    return np.where(
        candidates, scores.reshape(candidates.shape) | 1, np.iinfo(np.int64).min
    ).argmax(axis=1)


def _apply_prefix_filter(assignments: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per member and bitmask, keeping a guest only where a host shares one of its rarest shingles."""
    host_masks = assignments.select(
        "region", "rarest", F.posexplode("hosts").alias("mask_no", "bits")
    ).filter("bits != 0")
    hosts_by_shingle = host_masks.withColumn("shingle", F.explode("rarest")).groupBy(
        "region", "shingle", "mask_no"
    )
    reachable_masks = (
        assignments.select("region", "doc_id", F.explode("rarest").alias("shingle"))
        .join(
            scratch.stage(
                hosts_by_shingle.agg(F.bit_or("bits").alias("bits")), "hosted"
            ),
            ["region", "shingle"],
        )
        .groupBy("region", "doc_id", "mask_no")
        .agg(F.bit_or("bits").alias("reach"))
    )
    masks = {
        "hosts": F.get("hosts", "mask_no"),
        "visits": F.get("visits", "mask_no").bitwiseAND(F.col("reach")),
    }
    return (
        assignments.drop("rarest")
        .join(reachable_masks, ["region", "doc_id"])
        .withColumns(masks)
    )


def _split_into_subregions(assignments: DataFrame) -> DataFrame:
    membership_mask = F.col("hosts").bitwiseOR(F.col("visits"))
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)),
        lambda bit: F.bit_get(membership_mask, bit) == 1,
    )
    exploded = assignments.withColumn("part", F.explode_outer(bit_positions))
    is_host = F.bit_get("hosts", "part") == 1
    is_guest = F.bit_get("visits", "part") == 1
    sides = _swap_unless_split_left(left=is_host, right=is_guest)
    return exploded.filter(is_host | is_guest).select(
        F.concat_ws("/", "region", F.col("mask_no") * _MASK_BITS + F.col("part")).alias(
            "region"
        ),
        "doc_id",
        "radius",
        "load",
        *(side.alias(name) for name, side in sides.items()),
        (F.col("part") % 3 == _BALL).alias("ball"),
    )


def _swap_unless_split_left(**pair: Column) -> dict[str, Column]:
    swapped = zip(pair.items(), reversed(pair.values()))
    return {
        name: F.when(F.col("split_left"), column).otherwise(other)
        for (name, column), other in swapped
    }
