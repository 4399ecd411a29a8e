"""Test chat snapshot deduplication against a brute-force pairwise comparison. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from gazette.llm import jobs
from gazette.llm.chat import (
    deduplicate_and_render,
    find_maximal_conversations,
    render_conversations,
)
from gazette.operators import skew
from tests.llm.made_up import table
from tests.support.compare import read_table, to_rows, to_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def deduplicate_by_brute_force(turns: list[tuple]) -> dict[int, list[tuple]]:
    chats = defaultdict(list)
    for conv_id, _, *content in sorted(set(turns), key=lambda turn: turn[:2]):
        chats[conv_id].append(tuple(content))
    return {
        chat_id: chat
        for chat_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or other_id < chat_id)
            for other_id, other in chats.items()
        )
    }


def render_chat(chat: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat)


@pytest.mark.parametrize(
    "task_rows",
    [skew.TASK_ROWS, 10],
    ids=["short chats", "a chat too long for one task"],
)
def test_keeps_only_maximal_conversations(spark, monkeypatch, task_rows):
    monkeypatch.setattr(skew, "TASK_ROWS", task_rows)
    rng = random.Random(17)
    contents = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", ""),
        ("user", None),
        (None, "user"),
        ("use", "rhi"),
    ]
    long_chat = rng.choices(contents, k=200)
    chats = [long_chat[:size] for size in (200, 199, 50)]
    chats += [rng.choices(contents, k=rng.randint(1, 4)) for _ in range(150)]
    turns = [
        (conv_id, 3 * position + conv_id % 5, *content)
        for conv_id, chat in zip(rng.sample(range(500), len(chats)), chats)
        for position, content in enumerate(chat)
    ]
    turns_df = table(
        spark,
        [*turns, *turns[::7], (None, 0, "user", "lost")],
        TURN_SCHEMA,
        clashing="n_turns prefix_low before",
    )
    expected = sorted(
        (conv_id, len(chat))
        for conv_id, chat in deduplicate_by_brute_force(turns).items()
    )
    assert (
        to_sorted_tuples(find_maximal_conversations(turns_df), "conv_id", "n_turns")
        == expected
    )


def test_snapshots_are_deduplicated_and_rendered_with_loss_spans(spark):
    chat = [
        ("user", "Grüezi 😀"),
        ("assistant", "x" * 300_000),
        ("user", "More?"),
        ("assistant", "No."),
    ]
    turns = [
        (size, position, *content)
        for size in range(1, 5)
        for position, content in enumerate(chat[:size])
    ]
    (row,) = to_rows(
        deduplicate_and_render(
            table(spark, turns * 2, TURN_SCHEMA, clashing="part stop")
        )
    )
    assert (row["conv_id"], row["n_turns"], row["text"]) == (4, 4, render_chat(chat))
    span_texts = [
        row["text"][span["start"] : span["stop"]] for span in row["trained_spans"]
    ]
    assert span_texts == [f"{chat[1][1]}<|im_end|>\n", "No.<|im_end|>\n"]


def test_tied_and_null_turns_are_ordered_deterministically(spark):
    turns = [
        (conv_id, *turn)
        for conv_id in (1, 2)
        for turn in [(0, "user", "b"), (0, "bot", "a"), (None, None, None)]
    ]
    expected = render_chat([("unknown", ""), ("bot", "a"), ("user", "b")])
    assert to_sorted_tuples(
        deduplicate_and_render(table(spark, turns, TURN_SCHEMA)), "conv_id", "text"
    ) == [(1, expected)]


def test_long_conversation_is_rendered_in_parts_without_python_udfs(spark):
    chat = [("user", str(position)) for position in range(10)]
    turns_df = table(
        spark,
        [(1, position, *content) for position, content in enumerate(chat)],
        TURN_SCHEMA,
    )
    parts_df = render_conversations(turns_df, turns_per_part=4)
    assert to_sorted_tuples(parts_df, "part", "text") == [
        (part, render_chat(chat[4 * part :][:4])) for part in range(3)
    ]
    assert "Python" not in parts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "task_rows", [skew.TASK_ROWS, 3], ids=["in one task", "in slices"]
)
def test_part_sizes_are_independent_of_turn_numbering(spark, monkeypatch, task_rows):
    monkeypatch.setattr(skew, "TASK_ROWS", task_rows)
    numberings = [
        [None] * 10,
        [7] * 10,
        range(-10, 0),
        range(0, 10**10, 10**9),
        [0, 10**9],
    ]
    turns = [
        (conv_id, turn, None, f"{conv_id}.{position}")
        for conv_id, turn_numbers in enumerate(numberings)
        for position, turn in enumerate(turn_numbers)
    ]
    turns_df = table(spark, turns * 2, TURN_SCHEMA, clashing="key place count")
    parts = to_sorted_tuples(
        deduplicate_and_render(turns_df, turns_per_part=4),
        "conv_id",
        "part",
        "n_turns",
        "text",
    )
    expected_sizes = [
        (conv_id, part, size)
        for conv_id in range(4)
        for part, size in enumerate([4, 4, 2])
    ]
    assert [part[:3] for part in parts] == [*expected_sizes, (4, 0, 2)]
    concatenated = [
        (conv_id, "".join(part[3] for part in parts if part[0] == conv_id))
        for conv_id in range(5)
    ]
    assert concatenated == to_sorted_tuples(
        render_conversations(turns_df), "conv_id", "text"
    )


def test_empty_input_returns_no_conversations(spark):
    assert deduplicate_and_render(table(spark, [], TURN_SCHEMA)).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    chats = deduplicate_by_brute_force(
        [tuple(turn.values()) for turn in read_table(sample_dir, "conversations")]
    )
    expected = sorted((conv_id, render_chat(chat)) for conv_id, chat in chats.items())
    assert (
        to_sorted_tuples(jobs.chat_snapshots(spark, sample_dir), "conv_id", "text")
        == expected
    )
