"""Test language identification against a reference model on synthetic languages, and for held-out accuracy on sample data."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gazette.llm import jobs
from gazette.llm.language import (
    LanguageModel,
    build_codewords,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from tests.llm.made_up import SYLLABLES, generate_text, table
from tests.support.compare import read_table, to_rows, to_sorted_tuples

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, generate_text(rng, language, 80), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 30)
    ]
    edge_case_rows = [
        rows[0],
        (200, None, "ka"),
        (201, "12 34", "digits"),
        (202, "kaki", None),
        (None, "lole", "lo"),
    ]
    return train_language_model(
        table(spark, rows + edge_case_rows, LABELLED_DOC_SCHEMA, clashing="lot place"),
        sample_per_language=20,
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 20])
def test_codewords_differ_in_over_half_their_bits_and_no_bit_is_constant(n_languages):
    codes = build_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codes, 2)) > codes.shape[1] / 2
    assert (np.ptp(codes, axis=0) == 2).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codes = build_codewords(6)
    uniform_weights = np.full_like(codes, 1 / codes.shape[1])

    def decode(reliability: np.ndarray, n_flipped: int) -> int:
        margins = codes[2].copy()
        margins[np.flatnonzero(codes[2] != codes[3])[:n_flipped]] *= -1
        return (
            LanguageModel(tuple("abcdef"), codes, np.empty(0), reliability)
            .decode(margins[None])
            .argmax()
        )

    masked_weights = uniform_weights.copy()
    masked_weights[2, np.flatnonzero(codes[2] != codes[3])[:9]] = 0
    assert [
        decode(uniform_weights, 7),
        decode(uniform_weights, 9),
        decode(masked_weights / masked_weights.sum(axis=1, keepdims=True), 9),
    ] == [2, 3, 2]


def hash_ngrams(text: str) -> list[int]:
    normalized = b" %b   " % b" ".join(
        re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    ngrams = (
        normalized[start : start + order]
        for start in range(len(normalized) - 3)
        for order in (2, 3, 4)
    )
    return [
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
    ]


class ReferenceModel:
    """Pure-Python reference for fitting and decoding. Each bit is a binary split with the last language in the negative class."""

    def __init__(self, examples: list[tuple[str, str]]):
        self.languages = sorted({language for _, language in examples})
        self.shares = {}
        for language in self.languages:
            counts = Counter(
                ngram
                for text, label in examples
                if label == language
                for ngram in hash_ngrams(text)
            )
            self.shares[language] = {
                ngram: count / counts.total() for ngram, count in counts.items()
            }
        self.splits = [
            positives
            for n in range(1, len(self.languages))
            for positives in combinations(self.languages[:-1], n)
        ]
        self.scales = {positives: self.scale(positives) for positives in self.splits}
        self.right = Counter(
            (language, positives)
            for language in self.languages
            for positives in self.splits
        )
        for text, language in examples:
            self.right.update(
                (language, split)
                for split in self.splits
                if (self.margin(text, split) > 0) == (language in split)
            )

    def log_odds(self, ngram: int, positives: tuple) -> float:
        groups = positives, [
            language for language in self.languages if language not in positives
        ]
        means = [
            sum(
                0.95 * self.shares[label].get(ngram, 0) + 0.05 / 2**16
                for label in group
            )
            / len(group)
            for group in groups
        ]
        return math.log(means[0] / means[1])

    def scale(self, positives: tuple) -> tuple[float, float]:
        mean_log_odds = {
            label: sum(
                freq * self.log_odds(ngram, positives) for ngram, freq in freqs.items()
            )
            for label, freqs in self.shares.items()
        }
        upper = min(mean_log_odds.pop(label) for label in positives)
        lower = max(mean_log_odds.values())
        return (upper + lower) / 2, (upper - lower) / 2

    def margin(self, text: str, positives: tuple) -> float:
        ngrams, (midpoint, spread) = hash_ngrams(text), self.scales[positives]
        mean = sum(
            (self.log_odds(ngram, positives) - midpoint) / spread for ngram in ngrams
        ) / len(ngrams)
        return max(-1, min(mean, 1)) * len(ngrams) / (len(ngrams) + 15)

    def predict(self, text: str) -> tuple[str, float, bool]:
        odds = {}
        for language in self.languages:
            losses = [
                math.exp(
                    self.margin(text, positives) * (-1 if language in positives else 1)
                )
                for positives in self.splits
            ]
            weights = [self.right[language, positives] for positives in self.splits]
            odds[language] = math.exp(
                -4.5 * math.sumprod(losses, weights) / sum(weights)
            )
        second, best = (
            value / sum(odds.values()) for value in sorted(odds.values())[-2:]
        )
        return max(odds, key=odds.get), best, best - second < 0.1


def test_fitting_and_decoding_match_reference_model(spark):
    rng = random.Random(22)

    def generate_mixed_text(language: str) -> str:
        return f"{generate_text(rng, language, rng.randint(1, 30))}, {generate_text(rng, rng.choice(list(SYLLABLES)), 9).upper()}"

    examples = [
        (generate_mixed_text(language), language) for language in list(SYLLABLES) * 15
    ]
    texts = [generate_mixed_text(language) for language in list(SYLLABLES) * 40]
    model = train_language_model(
        table(
            spark,
            [(doc_id, *example) for doc_id, example in enumerate(examples)],
            LABELLED_DOC_SCHEMA,
        )
    )
    actual = to_sorted_tuples(
        identify_language(table(spark, list(enumerate(texts))), model).drop("text")
    )
    expected = list(map(ReferenceModel(examples).predict, texts))
    assert [row[1:] for row in actual] == [
        pytest.approx(prediction, abs=1e-4) for prediction in expected
    ]
    assert {ambiguous for *_, ambiguous in expected} == {True, False}


def test_tie_resolves_to_first_language_and_is_ambiguous(spark):
    model = train_language_model(
        table(spark, [(1, "kaki", "second"), (2, "kaki", "first")], LABELLED_DOC_SCHEMA)
    )
    assert to_sorted_tuples(
        identify_language(table(spark, [(1, "kiku")]), model).drop("text")
    ) == [(1, "first", 0.5, True)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(
            table(
                spark,
                [(index, "kaki", str(index)) for index in range(257)],
                LABELLED_DOC_SCHEMA,
            )
        )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(12)
    mostly_lo_text = (
        f"{generate_text(rng, 'ka', 20_000)} {generate_text(rng, 'lo', 200_000)}"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = … 15"),
        (4, "SCHÖBÄR"),
        (4, "SCHÖBÄR"),
        (5, mostly_lo_text),
        (None, "kiku"),
    ]
    result_df = identify_language(
        table(spark, docs, clashing="score lang_pred lang"), model
    )
    assert model.languages == ("ka", "lo", "ßü")
    assert [
        (*row, score > 0.5)
        for *row, score in to_sorted_tuples(
            result_df, "doc_id", "lang_pred", "ambiguous", "score"
        )
    ] == [
        *[(doc_id, "und", False, False) for doc_id in (1, 2, 3)],
        *[(4, "ßü", False, True)] * 2,
        (5, "lo", False, True),
        (None, "ka", False, True),
    ]


def test_mixed_language_text_is_dropped_only_when_balanced(spark, model):
    rng = random.Random(13)
    docs = [
        (
            ka_pct,
            f"{generate_text(rng, 'ka', 10 * ka_pct)} {generate_text(rng, 'lo', 1000 - 10 * ka_pct)}",
        )
        for ka_pct in range(101)
    ]
    identified_df = drop_unidentified(
        table(spark, [*docs, (-1, "?"), (-2, None)]), model
    )
    dropped_ids = set(range(-2, 101)) - {
        doc_id for (doc_id,) in to_sorted_tuples(identified_df, "doc_id")
    }
    assert {-1, -2} < dropped_ids <= {-1, -2, *range(40, 61)}


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "kaki", "ka")], ("ka", 1.0))]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    model = train_language_model(table(spark, rows, LABELLED_DOC_SCHEMA))
    assert to_sorted_tuples(
        identify_language(table(spark, [(1, "lole")]), model), "lang_pred", "score"
    ) == [expected]
    assert drop_unidentified(table(spark, [(1, "lole")]), model).count() == 1
    assert identify_language(table(spark, []), model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")
    }
    rows = to_rows(jobs.language_id(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )
    assert np.mean([row["ambiguous"] for row in rows]) < 0.01
