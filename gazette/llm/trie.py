"""Prefix trie of conversations, built from deduplicated turn sequences.

Turns in a shared prefix only need to be stored, or run through a model, once. The trie records where conversations
diverge and how much is saved. Identical conversations are first deduplicated into one sequence with a weight and a
list of the ids that end there. An anti-join finds the leaves by dropping sequences that are a prefix of another. Each
node is then an aggregate over the weighted prefixes of the sequences.

Texts are hashed map-side and never shuffled. Every step is an aggregation, a join or a running sum, so the cost
scales with the number of turns, regardless of the trie's depth or how many conversations share a node.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.llm.frames import text_digest, scratch_space
from gazette.operators.skew import max_group_size, with_row_number, with_running_sums
from gazette.workspace import write_with_metrics

# Maximum number of ids in one row of an end list.
IDS_PER_PART = 10_000

NODE_KEY = ["conv_id", "depth"]

# A prefix is identified by three sums of signed 44-bit hashes, which leaves headroom for billions of turns.
_LANES = ("lane_1", "lane_2", "lane_3")
_SPARE_BITS = 20


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct turn prefix, keyed by its smallest member ``conv_id`` and its ``depth``.

    In addition to the key, ``nodes`` contains:

    - ``parent_conv_id``, null at the root, and ``n_children``.
    - ``n_convs``: the number of members, i.e. conversations that start with this prefix.
    - ``n_chars`` and ``content``: the last turn's text length in code points, and that turn's digest.
    - ``n_leaves``: the number of leaves in the subtree, which includes the node itself.
    - ``saved_chars``: the sum of ``(n_convs - 1) * n_chars`` over the subtree.

    ``ends`` lists the conversations that end at each node in ``members``, ascending when read in ``part`` order.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    extra_ids: DataFrame | None = None,
    ids_per_part: int = IDS_PER_PART,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id, turn, role, text``. Other columns are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Only the order matters, not the values.
    A null role or text is treated as empty, a duplicate row counts as another turn, and rows with a null ``conv_id``
    are dropped. A ``conv_id`` that appears only in ``extra_ids`` is an empty conversation and ends at the root.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    with scratch_space(turns.sparkSession) as scratch:
        hashed_turns = scratch.stage(
            _hash_turns(turns).select("conv_id", "turn", "content", "n_chars"), "turns"
        )
        max_prefixes = max_group_size(hashed_turns, ["conv_id"]) + 1
        conv_ids = hashed_turns.select("conv_id")
        if extra_ids is not None:
            conv_ids = conv_ids.union(
                extra_ids.select(F.col("conv_id").cast("long")).dropna()
            )
        prefixes = scratch.stage(
            _build_prefixes(hashed_turns, conv_ids.distinct(), max_prefixes), "prefixes"
        )

        end_nodes = scratch.stage(
            prefixes.groupBy("conv_id").agg(F.max("node").alias("node")),
            "conversations",
        )
        deduplicated = end_nodes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")
        )
        sequences, max_weight = write_with_metrics(
            scratch.stage, deduplicated, "sequences", F.zeroifnull(F.max("weight"))
        )
        leaves = sequences.join(
            prefixes.select(F.col("parent").alias("node")).distinct(),
            "node",
            "left_anti",
        )
        flagged_sequences = sequences.drop("node").join(
            leaves.select("conv_id", F.lit(True).alias("is_leaf")), "conv_id", "left"
        )
        weighted_prefixes = scratch.stage(
            prefixes.join(scratch.stage(flagged_sequences, "leaves"), "conv_id"),
            "weighted-prefixes",
        )
        nodes = weighted_prefixes.groupBy("node", "parent", "content", "n_chars").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("is_leaf").alias("n_leaves"),
        )
        nodes = scratch.stage(nodes, "nodes")
        return PrefixTrie(
            scratch.keep(
                _with_tree_stats(nodes, weighted_prefixes, max_prefixes), "trie-nodes"
            ),
            scratch.keep(
                _build_end_lists(end_nodes, nodes, max_weight, ids_per_part),
                "trie-ends",
            ),
        )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, null at the root. Shared turns appear only once."""
    join_keys = ["conv_id", "content"]
    return nodes.join(
        _hash_turns(turns).select(*join_keys, "role", "text").dropDuplicates(join_keys),
        join_keys,
        "left",
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of each end list formatted as comma-separated decimal ids.

    SHA-256 cannot be parallelized across tasks. Multi-part lists are hashed incrementally, never held fully in memory.
    """
    parts = trie.ends.select(
        *NODE_KEY,
        "part",
        F.array_join(F.col("members").cast("array<string>"), ",").alias("ids"),
    )
    multipart_keys = trie.ends.filter("part = 1").select(*NODE_KEY)
    single_part_digests = (
        parts.filter("part = 0")
        .join(multipart_keys, NODE_KEY, "left_anti")
        .select(*NODE_KEY, F.sha2("ids", 256))
    )
    sorted_parts = (
        parts.join(multipart_keys, NODE_KEY, "left_semi")
        .repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "part")
    )
    digests = sorted_parts.mapInArrow(
        _stream_digests, "conv_id long, depth long, ends_sha256 string"
    ).union(single_part_digests)
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", role, text
    ).dropna(subset="conv_id")
    digest = text_digest(F.concat_ws(" ", F.octet_length("role"), "role", "text"))
    return valid_turns.withColumns(
        {"content": digest, "n_chars": F.length("text").cast("long")}
    )


def _build_prefixes(
    hashed_turns: DataFrame, conv_ids: DataFrame, max_prefixes: int
) -> DataFrame:
    """Return every prefix of every conversation, including the empty one, with its ``node`` and ``parent`` ids.

    An id consists of the depth and the running sums of the turn hashes, each salted with its depth. Sums are used
    because they can be combined across tasks.
    """

    def build_node_id(fields: dict[str, Column]) -> Column:
        return F.struct(
            *(col.cast("long").alias(field) for field, col in fields.items())
        )

    order_cols = ["turn", "content", "copy"]
    increments = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "depth", "content"), _SPARE_BITS)
        for lane in _LANES
    }
    df = with_row_number(
        hashed_turns.withColumn("copy", F.monotonically_increasing_id()),
        ["conv_id"],
        order_cols,
        "depth",
        max_prefixes,
    )
    df = with_running_sums(df, ["conv_id"], ["depth"], max_prefixes, **increments)
    increments = {"depth": F.lit(1)} | increments
    node = build_node_id({field: F.col(field) for field in increments}).alias("node")
    parent = build_node_id(
        {field: F.col(field) - increment for field, increment in increments.items()}
    ).alias("parent")
    roots = conv_ids.withColumns(
        {
            "node": build_node_id(dict.fromkeys(increments, F.lit(0))),
            "n_chars": F.lit(0).cast("long"),
        }
    )
    return df.select("conv_id", node, parent, "content", "n_chars").unionByName(
        roots, allowMissingColumns=True
    )


def _with_tree_stats(
    nodes: DataFrame, weighted_prefixes: DataFrame, max_prefixes: int
) -> DataFrame:
    """Add ``parent_conv_id``, ``n_children`` and the subtree total ``saved_chars`` to each node.

    Each node's savings are attributed to one sequence, that of its smallest member. Summing from a sequence's end back
    to a node, and then over all sequences through that node, counts every node in the subtree exactly once.
    """
    depth = F.col("node.depth").alias("depth")
    savings = ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saving")
    node_savings = nodes.filter("n_convs > 1").select("conv_id", depth, savings)
    paths = weighted_prefixes.select(
        "conv_id", "node", depth, (-depth).alias("height")
    ).join(node_savings, NODE_KEY, "left")
    cumulative_savings = with_running_sums(
        paths, ["conv_id"], ["height"], max_prefixes, saved_chars=F.zeroifnull("saving")
    )

    children = nodes.select(F.col("parent").alias("node"), F.lit(1).alias("n_children"))
    stat_cols = ["n_children", "saved_chars"]
    stats = children.unionByName(
        cumulative_savings.filter("saved_chars > 0").select("node", "saved_chars"),
        allowMissingColumns=True,
    )
    stats = stats.groupBy("node").agg(*(F.sum(name).alias(name) for name in stat_cols))
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.join(stats, "node", "left")
        .fillna(0, stat_cols)
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            depth,
            "parent_conv_id",
            "n_convs",
            "n_leaves",
            *stat_cols,
            "n_chars",
            "content",
        )
    )


def _build_end_lists(
    end_nodes: DataFrame, nodes: DataFrame, max_weight: int, ids_per_part: int
) -> DataFrame:
    ranked = with_row_number(end_nodes, ["node"], ["conv_id"], "place", max_weight)
    by_part = ranked.groupBy(
        "node", F.floor((F.col("place") - 1) / ids_per_part).alias("part")
    )
    member_lists = by_part.agg(F.sort_array(F.collect_list("conv_id")).alias("members"))
    return member_lists.join(nodes, "node").select(
        "conv_id", "node.depth", "part", "members"
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for (conv_id, depth), parts in groupby(rows, itemgetter(*NODE_KEY)):
        digest = hashlib.sha256(next(parts)["ids"].encode())
        for part in parts:
            digest.update(f",{part['ids']}".encode())
        yield pa.record_batch(
            {
                "conv_id": [conv_id],
                "depth": [depth],
                "ends_sha256": [digest.hexdigest()],
            }
        )
