"""Tests comparing substring deduplication with brute-force window matching on synthetic text."""

import hashlib
import random
import re
from collections import Counter

import pytest

from gazette.llm import frames, jobs, repeats
from gazette.llm.substrings import remove_repeated_passages
from tests.llm.made_up import apply_random_edits, generate_words, table
from tests.support.compare import (
    assert_same_rows,
    read_table,
    to_rows,
    to_sorted_tuples,
)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def deduplicate_by_brute_force(docs: list[tuple], window: int) -> list[list[str]]:
    min_doc_id_by_hash = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_doc_id_by_hash.update(
            dict.fromkeys(map(hash, sliding_windows(split_words(text), window)), doc_id)
        )
    deduplicated_docs = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(
            sliding_windows(words, window) if doc_id is not None else []
        ):
            if min_doc_id_by_hash[hash(ngram)] < doc_id:
                removed_positions.update(range(start, start + window))
        deduplicated_docs.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated_docs


def longest_by_brute_force(docs: list[tuple], length: int) -> list[int]:
    tokenized_docs = [
        split_words(text) if doc_id is not None else [] for doc_id, text in docs
    ]
    longest_repeats = [0] * len(docs)
    while counts := Counter(
        ngram for words in tokenized_docs for ngram in sliding_windows(words, length)
    ):
        for i, words in enumerate(tokenized_docs):
            if any(counts[ngram] > 1 for ngram in sliding_windows(words, length)):
                longest_repeats[i] = length
        length *= 2
    return longest_repeats


def make_edge_case_docs() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_words(rng, 9)
    article = generate_words(rng, 30)
    texts = [
        None,
        "",
        " \n ",
        "one",
        "ab " * 25,
        "Ab ab ab ab ab ab",
        " ".join(passage),
    ]
    texts += ["ü\xa0x " * 7, "ü\xa0x " * 6]
    texts += [
        rng.choice(" \n\t\v").join(apply_random_edits(rng, article, n_edits))
        for n_edits in (0, 0, 1, 1, 2, 5)
    ]
    texts += [
        "  ".join(
            [*generate_words(rng, size), *passage, *generate_words(rng, 4 - size)]
        )
        for size in range(5)
    ] * 3
    texts += [" ".join(rng.choices("xyz", k=25)) for _ in range(20)]
    docs = list(
        zip(rng.sample([*range(-20, 40), 2**63 - 1, -(2**63)], len(texts)), texts)
    )
    return [
        *docs,
        docs[10],
        (docs[10][0], " ".join(passage)),
        (None, " ".join(article)),
    ]


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 5), (5, repeats.MAX_FAN_OUT), (6, 3)]
)
def test_removed_words_match_brute_force_across_fan_out_limits(
    spark, many_tasks, monkeypatch, window, fan_out
):
    monkeypatch.setattr(repeats, "MAX_FAN_OUT", fan_out)
    docs = make_edge_case_docs()
    conflicting_columns = "n_words N_REMOVED starts length text_key _added_0"
    result_df = remove_repeated_passages(
        table(spark, docs, clashing=conflicting_columns),
        window,
        measure_repeats=window > 1,
    )
    longest_repeats = longest_by_brute_force(docs, window)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            kept_words,
            length if window > 1 else min(length, 1),
        )
        for (doc_id, text), kept_words, length in zip(
            docs, deduplicate_by_brute_force(docs, window), longest_repeats
        )
    ]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split_words(row["text"]),
            row["longest_repeat"],
        )
        for row in to_rows(result_df)
    ]
    assert Counter(map(str, actual)) == Counter(map(str, expected))
    assert {"starts", "length", "text_key", "_added_0"} <= set(result_df.columns)


def test_preserves_whitespace_and_does_not_truncate_very_long_text(
    spark, monkeypatch, spark_conf
):
    monkeypatch.setattr(frames, "LOOKUP_BYTES", -1)
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = " ".join(generate_words(random.Random(2), 600_000))
    docs = [
        (1, f"{long_text} a b c"),
        (2, " x\n\na b  c\ny\tz a b c \n"),
        (3, None),
        (4, " left\talone "),
    ]
    result_df = remove_repeated_passages(table(spark, docs, splits=1), window=3)
    assert to_sorted_tuples(result_df, "doc_id", "text", "removed_spans") == [
        (1, docs[0][1], []),
        (2, " x\n\ny\tz", [{"start": 1, "stop": 4}, {"start": 6, "stop": 9}]),
        (3, None, []),
        (4, " left\talone ", []),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(split_words(text)),
            "n_removed": len(split_words(text)) - len(kept_words),
            "kept_sha256": hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        }
        for (doc_id, text), kept_words in zip(
            docs, deduplicate_by_brute_force(docs, 50)
        )
    ]
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(
        jobs.substring_dedup(spark, data_dir).drop("longest_repeat"), expected
    )
