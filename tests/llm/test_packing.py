"""Test that sequence packing round-trips the tokenizer's ids exactly, using synthetic texts."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gazette.llm import jobs, packing, tokens
from gazette.llm.packing import assemble_sequences, find_min_slack_fill, pack_documents
from gazette.llm.tokens import TextEncoder
from tests.llm.made_up import generate_text, table
from tests.support.compare import read_table, to_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "ΟΔΟΣ Σ",
    "e ́ é İ it 's IT'S",
    "a<|endoftext|>b",
    "x\x1cy\xa0z　",
    "9" * 300,
]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def check_sequence_lengths(pieces: list[dict], capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within ``capacity``, and return the sequence lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    texts=st.lists(
        st.text()
        | st.text("aZЖİſµ,!'s1.é́ \t\n\v\x85")
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_cached_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert list(map(ids_of, encoder.encode(pa.array(texts, pa.string())))) == expected


@pytest.mark.parametrize("memory_bytes", [0, 100, 1 << 20])
def test_word_cache_handles_hash_collisions_at_any_cache_size(
    monkeypatch, memory_bytes
):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory_bytes)
    colliding_words = [f"beginning{middle}attheend" for middle in "xyz"]
    assert len(set(tokens._hash_word_ends(pa.array(colliding_words)))) == 1
    cache, encoded_words = tokens._WordCache(), []

    def encode(words: pa.Array) -> pa.Array:
        encoded_words.extend(words.to_pylist())
        return words.cast(pa.binary())

    for words in (
        ["a", colliding_words[0]],
        [],
        [*colliding_words, "ü", "a"],
        ["a"],
        colliding_words[::-1],
    ):
        assert cache.ids_of(pa.array(words, pa.string()), encode).to_pylist() == [
            word.encode() for word in words
        ]
    assert encoded_words.count("a") == (1 if memory_bytes else 3)


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 100),
)
def test_min_slack_fill_is_optimal(available, capacity):
    selected = find_min_slack_fill(available.items(), capacity)
    totals = (
        np.dot(list(available), counts)
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_packing_round_trips_all_tokens(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(packing, "POOL_SEQUENCES", 5)
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, "lo", 30_000),
        *(generate_text(rng, "ka", rng.randint(1, 60)) for _ in range(150)),
    ]
    docs = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    docs_df = table(spark, docs, clashing="length offset split")
    pieces_df = pack_documents(
        docs_df, jobs.tokenizer_path(), end_id=1, capacity=100, max_slack=2
    )
    sequences = {
        row["sequence_id"]: row
        for row in to_rows(assemble_sequences(pieces_df, capacity=100, pad_id=7))
    }

    unpacked = Counter()
    for piece in to_rows(pieces_df.coalesce(1)):
        ids = ids_of(sequences[piece["sequence_id"]]["ids"])[piece["offset"] :][
            : piece["length"]
        ]
        unpacked.update(
            (piece["doc_id"], piece["doc_tokens"], *token)
            for token in enumerate(ids, piece["start"])
        )
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]
    assert unpacked == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert (
        sum(length < 98 for length in check_sequence_lengths(to_rows(pieces_df), 100))
        <= 3
    )
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 100 - row["n_tokens"]
        assert ids_of(row["ids"])[row["n_tokens"] :] == [7] * padding


def test_splits_documents_too_long_to_share_a_sequence(spark):
    pieces = to_rows(
        pack_documents(
            table(spark, [(n, "a " * 59) for n in range(10)]),
            jobs.tokenizer_path(),
            1,
            100,
        )
    )
    assert check_sequence_lengths(pieces, 100) == [100] * 6


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(table(spark, []), jobs.tokenizer_path(), 1).isEmpty()


def test_job_packs_sample_data_with_little_padding_and_few_splits(spark, sample_dir):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    pieces = to_rows(jobs.packed_pieces(spark, sample_dir))
    pieces_by_doc_id = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc_id[piece["doc_id"]].append(piece)
    for doc in read_table(sample_dir, "documents"):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        start = 0
        for piece in pieces_by_doc_id[doc["doc_id"]]:
            checksum = zlib.crc32(
                np.array(ids[start : start + piece["length"]], "<u4").tobytes()
            )
            assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (
                start,
                checksum,
                len(ids),
            )
            start += piece["length"]
        assert start == len(ids)
    assert np.mean(check_sequence_lengths(pieces, 2048)) > 0.995 * 2048
    assert (
        sum(piece["start"] % 2048 > 0 for piece in pieces) < len(pieces_by_doc_id) / 10
    )
