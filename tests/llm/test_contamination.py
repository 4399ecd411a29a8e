"""Test benchmark contamination detection against a brute-force n-gram search on synthetic texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gazette.llm import jobs, large_benchmarks
from gazette.llm.contamination import (
    MAX_BROADCAST_BYTES,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from gazette.llm.wu_manber import PatternSet
from tests.llm.made_up import generate_words, table
from tests.support.compare import assert_same_rows, read_table, to_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def hits_by_brute_force(
    texts: list[str | None], items: list[tuple], window: int = 13
) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        results.append(
            {
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "item_ids": sorted(map(str, matched_ids - {None})),
            }
        )
    return results


def make_edge_case_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    instruction = generate_words(rng, 13)
    question = generate_words(rng, 30)
    items = [
        (item_id, " ".join(instruction + generate_words(rng, 3)))
        for item_id in (2, 10, 1)
    ]
    items += [
        (5, " ".join(question)),
        (5, " ".join(question)),
        (6, "Zwölf!"),
        (7, "a b, c"),
        (None, "no id"),
    ]
    items += [(8, None), (9, " ?! "), (11, " ".join(question[20:] + instruction[:5]))]
    texts = [
        None,
        "",
        "...",
        "a b",
        "c",
        "ZWöLF",
        "ZWÖLF",
        "x_a-B\nc a b c d",
        "no id",
        " ".join(instruction[1:]),
    ]
    texts += [" ".join(question + instruction).upper(), "; ".join(question[3:17])]
    texts += [
        " ".join(generate_words(rng, size) + instruction)
        for size in (247, 248, 300_000)
    ]
    return [*enumerate(texts), (7, texts[7]), (None, "zwölf")], items


@pytest.mark.parametrize(
    "sent_bytes", [MAX_BROADCAST_BYTES, 500], ids=["sent", "joined"]
)
def test_hits_match_brute_force(spark, sent_bytes):
    docs, items = make_edge_case_tables()
    docs_df = table(spark, docs, clashing="n_hit item_id text_key contaminated")
    result_df = find_contamination(
        docs_df,
        table(spark, items, ITEM_SCHEMA, clashing="doc_id shard"),
        sent_bytes=sent_bytes,
    )
    expected = [
        {"doc_id": doc_id, "contaminated": 20 * hits["n_hit"] >= hits["n_words"] > 0}
        | hits
        for (doc_id, _), hits in zip(
            docs, hits_by_brute_force([text for _, text in docs], items)
        )
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert to_sorted_tuples(result_df.filter("doc_id = 10"), "hit_spans") == [
        ([{"start": 0, "stop": 43}],)
    ]


def test_large_benchmark_scans_corpus_once_and_joins_few_positions(
    spark, many_tasks, monkeypatch
):
    rng = random.Random(24)
    words = generate_words(rng, 300)
    items = [
        (item_id, " ".join(rng.choices(words, k=rng.randint(3, 40))))
        for item_id in range(2_000)
    ]
    texts = [
        " ".join([*rng.choices(words, k=500), items[item_id][1][:400], "x"])
        for item_id in range(100)
    ]
    (n_texts, n_joined), original_scan = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    ), large_benchmarks._Sieve.scan

    def scan_spy(prefilter, batches):
        for batch in original_scan(prefilter, batches):
            n_texts.add(len(batch))
            n_joined.add(len(batch["unskipped"].flatten()))
            yield batch

    monkeypatch.setattr(large_benchmarks._Sieve, "scan", scan_spy)
    result_df = find_contamination(
        table(spark, list(enumerate(texts))),
        table(spark, items, ITEM_SCHEMA),
        sent_bytes=10_000,
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "item_ids"),
        hits_by_brute_force(texts, items),
    )
    assert n_texts.value == len(texts) and 0 < n_joined.value < 0.05 * 500 * len(texts)


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = table(spark, [(1, "a b"), (2, None)], clashing="n_hit")
    items_df = table(spark, [(1, "a")], ITEM_SCHEMA)
    assert_same_rows(drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)), docs_df)
    assert to_sorted_tuples(drop_contaminated(docs_df, items_df)) == [
        (2, None, "useless")
    ]
    assert drop_contaminated(table(spark, []), items_df).isEmpty()


@given(
    st.lists(st.text("ab  ", max_size=700), max_size=4),
    st.lists(st.text("ab ", max_size=50)),
    st.integers(1, 9),
)
def test_index_search_matches_brute_force_on_small_alphabet(texts, item_texts, window):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    columns = [
        pa.array([item[index] for item in items], pa.string()) for index in (0, 1)
    ]
    hits = BenchmarkIndex(pa.table(columns, ["item_id", "text"]), window).search(
        pa.array(texts, pa.string())
    )
    without_spans = [
        {name: row[name] for name in ("n_words", "n_hit", "item_ids")}
        for row in hits.to_pylist()
    ]
    assert without_spans == hits_by_brute_force(texts, items, window)


def test_scan_skips_most_positions_without_missing_matches(monkeypatch):
    rng = np.random.default_rng(9)
    symbols = rng.integers(1, 500, 260)
    text = np.append(rng.integers(1, 500, 100_000), 0)
    expected_positions = np.arange(0, 99_000, 997)
    text[expected_positions[:, None] + np.arange(13)] = symbols[26:39]
    patterns = PatternSet(symbols, np.arange(0, 260, 13), np.full(20, 13))
    visited = []
    block_hashes = patterns.table._block_hashes
    monkeypatch.setattr(
        patterns.table,
        "_block_hashes",
        lambda values, ends: visited.extend(ends) or block_hashes(values, ends),
    )
    assert (
        sorted(
            position
            for positions, _ in patterns.occurrences(text)
            for position in positions
        )
        == expected_positions.tolist()
    )
    assert len(visited) < len(text) / 8


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    items = [tuple(item.values()) for item in read_table(sample_dir, "benchmark")]
    expected = [
        (
            doc["doc_id"],
            hits["n_words"],
            hits["n_hit"],
            len(hits["item_ids"]),
            hashlib.sha256(",".join(hits["item_ids"]).encode()).hexdigest(),
            20 * hits["n_hit"] >= hits["n_words"] > 0,
        )
        for doc, hits in zip(
            docs, hits_by_brute_force([doc["text"] for doc in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(jobs.benchmark_overlap(spark, sample_dir)) == sorted(
        expected
    )
