"""Deduplicate cumulative snapshots in chat logs and render the remaining conversations.

A service that logs every request stores a conversation once per turn, each time with all earlier turns.
Training on such a log would repeat the opening turns many times.

Turns are rows of ``conv_id, turn, role, text``, ordered by ``turn`` (nulls first), then by role and a hash of the
text. Only the order matters, not the turn numbers. Duplicate rows count as one turn, rows with a null
``conv_id`` are dropped, and other columns are ignored. A null role or text is distinct from an empty string.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.frames import scratch_space
from gazette.operators.skew import max_group_size, with_row_number, with_running_sums

# Maximum number of turns per rendered row.
TURNS_PER_PART = 4_096

_TURN_ORDER_COLUMNS = ["turn", "role", "content_high", "content_low"]
_PREFIX_KEY = ["n_turns", "prefix_high", "prefix_low"]


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``before_role``, the role, ``before_text``, the text and ``after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find conversations that are not a prefix of a longer one, keeping the smallest id among duplicates.

    Returns ``conv_id, n_turns, n_copies``. Only hashes are shuffled, and they are aggregated before the
    join, so a first turn shared by most conversations does not cause skew.
    """
    with scratch_space(turns.sparkSession) as scratch:
        hashed = scratch.stage(
            _with_content_hashes(turns)
            .select("conv_id", *_TURN_ORDER_COLUMNS)
            .distinct(),
            "turns",
        )
        prefixes = scratch.stage(_rolling_hashes(hashed), "prefixes")
        convs = (
            prefixes.groupBy("conv_id")
            .agg(F.max(F.struct(*_PREFIX_KEY)).alias("last"))
            .select("conv_id", "last.*")
        )
        deduped = convs.groupBy(*_PREFIX_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
        proper_prefixes = prefixes.filter("n_turns > 1").select("before.*").distinct()
        maximal = deduped.join(proper_prefixes, _PREFIX_KEY, "left_anti").select(
            "conv_id", "n_turns", "n_copies"
        )
        return scratch.keep(maximal, "maximal-conversations")


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``conv_id, part, n_turns``, the rendered ``text``, and ``trained_spans`` for the loss mask.

    Spans are half-open code point ranges covering each message of the trained role and its end marker.
    Null text is rendered as an empty string. To bound row size, each row holds at most ``turns_per_part``
    turns, regardless of their numbering. Concatenating the texts in ``part`` order gives the full conversation.
    """
    return _render(_assign_parts(turns, turns_per_part), template)


def deduplicate_and_render(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations. Texts are shuffled once, or twice for multi-part conversations."""
    parts = _assign_parts(turns, turns_per_part)
    keys = (
        parts.select("conv_id", "part")
        .distinct()
        .join(find_maximal_conversations(turns), "conv_id", "left_semi")
    )
    return _render(parts.join(keys, ["conv_id", "part"], "left_semi"), template)


def _with_content_hashes(turns: DataFrame) -> DataFrame:
    """Add two independent 64-bit hashes of role and text. Spark's hash skips nulls, so null flags are hashed too."""
    content = [F.isnull("role"), "role", F.isnull("text"), "text"]
    hash_cols = {
        f"content_{half}": F.xxhash64(F.lit(half), *content) for half in ("high", "low")
    }
    return turns.filter(F.isnotnull("conv_id")).withColumns(hash_cols)


def _rolling_hashes(hashed: DataFrame) -> DataFrame:
    """Compute the prefix hash up to and including each turn, with the previous prefix's key in ``before``.

    A prefix hash is the sum of its turns' hashes, each mixed with its position. Running sums can be computed
    across partitions, so even a very long conversation does not overload a single task.
    """
    max_turns = max_group_size(hashed, ["conv_id"])
    df = with_row_number(hashed, ["conv_id"], _TURN_ORDER_COLUMNS, "n_turns", max_turns)
    terms = {
        f"prefix_{half}": F.xxhash64("n_turns", f"content_{half}").cast(
            "decimal(20, 0)"
        )
        for half in ("high", "low")
    }
    df = with_running_sums(df, ["conv_id"], _TURN_ORDER_COLUMNS, max_turns, **terms)
    previous_prefix = [
        (F.col(name) - term).alias(name)
        for name, term in ({"n_turns": 1} | terms).items()
    ]
    return df.select(
        "conv_id", *_PREFIX_KEY, F.struct(*previous_prefix).alias("before")
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add content hashes and ``part``. Row numbers are computed only for long conversations, without the text."""
    df = _with_content_hashes(turns.select("conv_id", "turn", "role", "text"))
    join_key = F.struct("conv_id", *_TURN_ORDER_COLUMNS)
    first_part = F.lit(0).cast("long")
    with scratch_space(turns.sparkSession) as scratch:
        turn_counts = df.groupBy("conv_id").count()
        long_convs = scratch.keep(
            turn_counts.filter(F.col("count") > turns_per_part), "long-conversations"
        )
        if not (max_turns := long_convs.agg(F.max("count")).first()[0]):
            return df.withColumn("part", first_part)
        long_df = df.join(long_convs, "conv_id", "left_semi")
        hashed = scratch.stage(
            long_df.select("conv_id", *_TURN_ORDER_COLUMNS).distinct(), "turns"
        )
        numbered = with_row_number(
            hashed, ["conv_id"], _TURN_ORDER_COLUMNS, "place", max_turns
        )
        parts = numbered.select(
            join_key.alias("key"),
            F.floor((F.col("place") - 1) / turns_per_part).alias("part"),
        )
        split_df = (
            long_df.withColumn("key", join_key)
            .join(scratch.keep(parts, "turn-parts"), "key")
            .drop("key")
        )
    return (
        df.join(long_convs, "conv_id", "left_anti")
        .withColumn("part", first_part)
        .unionByName(split_df)
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER_COLUMNS)
    is_duplicate = F.struct(*_TURN_ORDER_COLUMNS).eqNullSafe(
        F.lag(F.struct(*_TURN_ORDER_COLUMNS)).over(turn_window)
    )
    turns = parts.withColumn("is_repeat", is_duplicate).filter("not is_repeat")

    role = F.coalesce("role", F.lit(template.unknown_role))
    body = F.concat(F.coalesce("text", F.lit("")), F.lit(template.after_text))
    rendered = F.concat(
        F.lit(template.before_role), role, F.lit(template.before_text), body
    )
    end_offset = F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turns = turns.withColumn("stop", end_offset)
    span = F.struct((F.col("stop") - F.length(body)).alias("start"), "stop")
    return turns.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            _sorted_list(F.struct("stop", rendered.alias("text")))["text"], ""
        ).alias("text"),
        _sorted_list(F.when(F.col("role") == template.trained_role, span)).alias(
            "trained_spans"
        ),
    )


def _sorted_list(values: Column) -> Column:
    return F.sort_array(F.collect_list(values))
