"""Tests comparing the depth-limited suffix sort with brute-force window counting on synthetic text."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, compress, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gazette.llm import jobs, suffixes
from gazette.llm.radix import leading_digits, sort_suffixes
from gazette.llm.suffixes import remove_repeated_bytes
from tests.llm.made_up import apply_random_edits, generate_words, generate_text, table
from tests.support.compare import assert_same_rows, read_table, to_sorted_tuples

RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"]


def deduplicate_by_brute_force(docs: list[tuple], threshold: int) -> list[dict]:
    def sliding_windows(content: bytes) -> list[bytes]:
        return [
            content[start : start + threshold]
            for start in range(len(content) - threshold + 1)
        ]

    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for content in contents for window in sliding_windows(content)
    )
    results = []
    for (doc_id, _), content in zip(docs, contents):
        removed_mask = bytearray(len(content))
        for start, window in enumerate(sliding_windows(content)):
            if counts[window] > 1:
                removed_mask[start : start + threshold] = b"\1" * threshold
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(content)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(
            dict(
                zip(
                    RESULT_COLUMNS,
                    (doc_id, len(content), sum(removed_mask), spans, kept_bytes),
                )
            )
        )
    return results


def assert_matches_brute_force(
    spark, docs: list[tuple], threshold: int, **options
) -> None:
    docs_df = table(spark, docs, clashing="key content n_bytes removed_spans _added_0")
    assert_same_rows(
        remove_repeated_bytes(docs_df, threshold, **options).select(RESULT_COLUMNS),
        deduplicate_by_brute_force(docs, threshold),
    )


@given(
    st.text("ab\0", min_size=30, max_size=200), st.integers(1, 30), st.integers(1, 200)
)
def test_suffixes_are_sorted_and_grouped_only_up_to_depth(text, depth, bucket_size):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    sorted_starts, is_group_start = sort_suffixes(
        data, starts, starts % bucket_size == 0, depth
    )
    keys = [
        (start // bucket_size, data[start : start + depth]) for start in sorted_starts
    ]
    assert sorted(sorted_starts) == list(starts) and keys == sorted(keys)
    assert list(is_group_start) == [
        key != previous_key for key, previous_key in zip(keys, [None, *keys])
    ]


@pytest.mark.parametrize("anchor_bytes", [1, 4, 14])
def test_equal_windows_share_leading_digit_but_have_distinct_anchors(anchor_bytes):
    data = bytes(random.Random(1).choices(b"ab", k=80_000))
    run_starts, digits = leading_digits(data, 14, anchor_bytes)
    anchors = np.searchsorted(run_starts, np.arange(len(data) - 13), "right") - 1
    windows = [data[start : start + 14] for start in range(len(anchors))]
    assert len(set(zip(windows, digits[anchors]))) == len(set(windows)) < len(windows)
    assert len(set(zip(windows, anchors))) == len(windows)


@pytest.mark.parametrize("threshold", [1, 9, 64])
def test_edge_case_texts_match_brute_force(spark, many_tasks, threshold):
    rng = random.Random(threshold)
    words = generate_words(rng, 60)
    passage = generate_text(rng, "ßü", 30)
    texts = [" ".join(apply_random_edits(rng, words, 4)) for _ in range(12)] + [
        generate_text(rng, "ßü", 90) for _ in range(12)
    ]
    texts += [
        None,
        "",
        " ",
        f"{passage}|{passage}",
        "z" * threshold,
        "y" * (threshold + 1),
        "xw" * 5_000,
        "\0" * 200,
    ]
    texts += [passage[:20], passage[20:], "".join(rng.choices("01", k=4_000))]
    docs = [
        *enumerate(texts),
        (12, texts[12]),
        (13, generate_text(rng, "ka", 50)),
        (None, texts[14][:300]),
    ]
    assert_matches_brute_force(spark, docs, threshold)


def test_finds_repeated_spans_in_very_long_text(spark):
    rng = random.Random(2)
    long_text = rng.randbytes(2_000_000).hex()
    docs = [
        (1, f"{long_text}-{long_text[70:470]}-{long_text[900:1299]}"),
        (2, long_text[-500:]),
    ]
    spans = to_sorted_tuples(
        remove_repeated_bytes(table(spark, docs)).selectExpr(
            "doc_id", "inline(removed_spans)"
        )
    )
    assert spans == [
        (1, 70, 470),
        (1, 3_999_500, 4_000_000),
        (1, 4_000_001, 4_000_401),
        (2, 0, 500),
    ]


def test_removes_many_spans_from_very_long_text(spark):
    rng = random.Random(4)
    passage = rng.randbytes(200).hex()
    unique_chunks = [f"<{rng.randbytes(150).hex()}>" for _ in range(15_000)]
    cleaned_df = remove_repeated_bytes(table(spark, [(1, passage.join(unique_chunks))]))
    ((spans, kept_bytes, text),) = cleaned_df.select(
        "removed_spans", "kept_bytes", "text"
    ).collect()
    original_text = passage.join(unique_chunks)
    bounds = [0, *(bound for span in spans for bound in span), None]
    assert len(spans) == len(unique_chunks) - 1 and all(
        passage in original_text[start:stop] for start, stop in spans
    )
    assert (
        text
        == kept_bytes.decode()
        == "".join(
            original_text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    )


def test_skewed_bucket_from_frequent_passage_is_repartitioned(
    spark, many_tasks, monkeypatch
):
    rng = random.Random(3)
    max_bucket_sizes = []
    original_sorted = suffixes._SuffixSorter._sorted

    def sorted_spy(self, snippets_df, n_suffixes):
        sizes_df = (
            snippets_df.selectExpr("digit", "length(content) - 31 AS size")
            .groupBy("digit")
            .sum("size")
        )
        max_bucket_sizes.append(
            max((size for _, size in to_sorted_tuples(sizes_df)), default=0)
        )
        return original_sorted(self, snippets_df, n_suffixes)

    monkeypatch.setattr(suffixes._SuffixSorter, "_sorted", sorted_spy)
    passage = rng.randbytes(24).hex()
    docs = [
        (doc_id, rng.randbytes(20).hex() + passage + rng.randbytes(20).hex())
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, docs + docs[:1] * 300, 32, bucket_suffixes=900)
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 900


def test_periodic_text_emits_each_distinct_window_once():
    contents = [b"start" + b"on and " * 250 + b"end", b"z" * 1_000]
    batch = pa.record_batch({"key": contents, "weight": [1, 1], "content": contents})
    runs = (
        pa.Table.from_batches(suffixes._split_into_runs(40, 10, [batch]))
        .drop_null()
        .to_pylist()
    )
    emitted_windows = [
        run["key"][start : start + 40]
        for run in runs
        for start in range(run["start"], run["stop"])
    ]
    assert sorted(emitted_windows) == sorted(
        {
            content[start : start + 40]
            for content in contents
            for start in range(len(content) - 39)
        }
    )


def test_text_drops_partially_removed_multibyte_characters(spark):
    docs = [
        (1, "aé-shared-é!"),
        (2, "bĩ-shared-è?"),
        (3, None),
        (4, "\N{REPLACEMENT CHARACTER}"),
    ]
    cleaned_df = remove_repeated_bytes(table(spark, docs, clashing="source"), 8)
    assert to_sorted_tuples(cleaned_df, "doc_id", "text", "kept_bytes", "source") == [
        (1, "a!", b"a\xc3\xa9!", "useless"),
        (2, "b?", b"b\xc4\xa8?", "useless"),
        (3, None, b"", "useless"),
        (4, docs[3][1], docs[3][1].encode(), "useless"),
    ]


def test_text_keeps_exactly_the_characters_with_no_removed_bytes(spark):
    rng = random.Random(5)
    docs = [
        (i, "".join(rng.choices("aéĩ€₭\N{REPLACEMENT CHARACTER}😀😁𝘀", k=25)))
        for i in range(40)
    ]
    expected = []
    for (doc_id, text), result in zip(docs, deduplicate_by_brute_force(docs, 10)):
        removed_offsets = {
            offset
            for span in result["removed_spans"]
            for offset in range(span["start"], span["stop"])
        }
        byte_ranges = pairwise(
            accumulate((len(character.encode()) for character in text), initial=0)
        )
        expected.append(
            (
                doc_id,
                "".join(
                    compress(
                        text,
                        (
                            removed_offsets.isdisjoint(range(*bounds))
                            for bounds in byte_ranges
                        ),
                    )
                ),
            )
        )
    assert (
        to_sorted_tuples(
            remove_repeated_bytes(table(spark, docs), 10), "doc_id", "text"
        )
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_bytes(table(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in map(
            dict.values, deduplicate_by_brute_force(docs, 400)
        )
    ]
    assert to_sorted_tuples(jobs.suffix_dedup(spark, sample_dir)) == sorted(expected)
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
