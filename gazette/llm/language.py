"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed byte n-grams
separates the languages with a 1 in that position from those with a 0. Decoding selects the codeword with the
lowest exponential loss, weighting each bit by how reliably it was predicted for that language. Codewords
differ in many bits, so decoding tolerates a few misclassified bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.frames import (
    with_struct_fields,
    restore_columns,
    rebalance_partitions,
    scratch_space,
    stash_columns,
)
from gazette.llm.words import iter_strings

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_SLICE_BYTES = 1 << 16
_LETTER = r"\p{L}"

# Map ASCII digits, punctuation and whitespace to spaces, since they carry no language signal.
_BYTE_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

# Weight of the uniform distribution mixed into each language's n-gram distribution to avoid zero probabilities.
_SMOOTHING = 0.05

# The n-gram count at which margins are halved, so that short texts get lower confidence.
_HALF_EVIDENCE = 15

# Softmax scale for converting losses to scores. A long monolingual text scores about 0.99.
_SHARPNESS = 4.5

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for up to six, otherwise a Hadamard code."""
    if n_languages <= 6:
        languages = 1 << np.arange(n_languages)
        bits = np.arange(1, 1 << max(n_languages - 1, 0))
    else:
        languages = np.arange(n_languages)
        bits = np.arange(1, 1 << (n_languages - 1).bit_length())
    return np.where(np.bitwise_count(languages[:, None] & bits) % 2, 1.0, -1.0)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has shape (features, bits); ``codes`` and ``reliability`` (languages, bits)."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def bit_margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin for the full text, in [-1, 1]."""
        total, n_grams = np.zeros(self.codes.shape[1]), 0
        for features in _extract_features(text):
            total += np.ones(len(features), np.float32) @ self.weights.take(
                features, axis=0
            )
            n_grams += len(features)
        return np.clip(total / n_grams, -1, 1) * n_grams / (n_grams + _HALF_EVIDENCE)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to normalized per-language scores."""
        losses = np.exp(-margins) @ (self.reliability * (self.codes > 0)).T
        losses += np.exp(margins) @ (self.reliability * (self.codes < 0)).T
        raw_scores = np.exp(-_SHARPNESS * losses)
        return raw_scores / raw_scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        """Return a struct of ``lang_pred, score, ambiguous`` for each text."""
        has_letter = regex.compile(_LETTER).search
        margins = np.zeros((len(texts), self.codes.shape[1]))
        is_scored = np.zeros(len(texts), bool)
        for row, text in enumerate(iter_strings(texts) if self.languages else ()):
            if has_letter(text):
                margins[row], is_scored[row] = self.bit_margins(text), True
        # Prepend two zero columns: one for "undetermined" and one to guarantee a second-best score.
        scores = np.hstack(
            [np.zeros((len(texts), 2)), self.decode(margins) * is_scored[:, None]]
        )
        second, best = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        columns = {
            "lang_pred": labels,
            "score": best,
            "ambiguous": is_scored & (best - second < min_score_gap),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())


def train_language_model(
    labelled_docs: DataFrame, sample_per_language: int = 1_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using at most ``sample_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id`` and are not truncated. Rows with a null language or no letters
    are ignored, and the rest are deduplicated by id and language. Returns a model with no languages if there are
    no usable rows or ``lang`` is missing. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, because
    the model is shipped to every task and takes about 0.25 MB per language.
    """
    if "lang" not in labelled_docs.columns:
        return _fit_classifiers({})
    with scratch_space(labelled_docs.sparkSession) as scratch:
        sample = scratch.stage(
            _sample_by_language(labelled_docs, sample_per_language), "language-sample"
        )
        feature_counts = _sums_by_language(sample, _count_features, _N_FEATURES)
        model = _fit_classifiers(feature_counts)
        # Reliability is based on the correct predictions per language and bit, with add-one smoothing.
        correct_counts = _sums_by_language(
            sample, partial(_find_correct_bits, model), model.codes.shape[1]
        )
    reliability = np.ones_like(model.codes)
    for row, language in enumerate(model.languages):
        reliability[row] += correct_counts.get(language, 0)
    return replace(
        model, reliability=reliability / reliability.sum(axis=1, keepdims=True)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, based only on each row's full ``text``.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties are broken
    alphabetically. The result is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages.
    """
    return with_struct_fields(
        rebalance_partitions(docs, "doc_id"), _predict_language(model, min_score_gap)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop rows with no letters or an ambiguous language. Keep the input columns and fill in null ``lang`` values."""
    scored = identify_language(
        stash_columns(docs.filter(F.col("text").rlike(_LETTER))), model, min_score_gap
    )
    predicted_lang = F.nullif("lang_pred", F.lit(UNDETERMINED))
    return restore_columns(
        scored.filter("not ambiguous"), lang=F.coalesce("row.lang", predicted_lang)
    )


def _predict_language(model: LanguageModel, min_score_gap: float) -> Column:
    return F.arrow_udf(
        lambda texts: model.predict(texts, min_score_gap), _PREDICTION_SCHEMA
    ).asNondeterministic()("text")


def _extract_features(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed byte n-grams of the lowercased, whitespace-normalized text in chunks."""
    words = text.lower().encode().translate(_BYTE_NORMALIZATION_TABLE).split()
    normalized = b" %b   " % b" ".join(words)
    four_grams = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1)
    masks = np.array([[256**order - 1] for order in _NGRAM_ORDERS], np.uint32)
    for start in range(0, len(four_grams), _SLICE_BYTES):
        ngrams = np.ascontiguousarray(four_grams[start : start + _SLICE_BYTES]) & masks
        yield (ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS).ravel()


def _sample_by_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's texts with the lowest id hashes, prefiltering by row counts to keep the shuffle small."""
    id_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    hashed = labelled_docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), id_hash.alias("lot"), "text"
    )
    if (
        len(counts := hashed.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        > MAX_LANGUAGES
    ):
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    fractions = (
        F.lit(value)
        for language, count in counts
        for value in (language, (1.2 * sample_size + 20) / count)
    )
    fraction = F.create_map(*fractions).cast("map<string, double>")[F.col("lang")]
    candidates = hashed.filter(
        (F.col("lot") <= fraction) & F.col("text").rlike(_LETTER)
    ).groupBy("lang", "lot")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked = candidates.agg(F.max("text").alias("text")).withColumn("place", rank)
    return (
        ranked.filter(F.col("place") <= sample_size)
        .repartition("lot")
        .select("lang", "text")
    )


def _sums_by_language(
    sample: DataFrame, get_indices, n_bins: int
) -> dict[str, np.ndarray]:
    """Return a per-language histogram of size ``n_bins`` of the indices yielded by ``get_indices(language, text)``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), iter_strings(batch["text"])
            ):
                if language not in sums:
                    sums[language] = np.zeros(n_bins, np.int64)
                for indices in get_indices(language, text):
                    np.add.at(sums[language], indices, 1)
        for language, counts in sums.items():
            indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(indices)),
                    "place": indices,
                    "n": counts[indices],
                }
            )

    partial_sums = sample.mapInArrow(
        aggregate_partition, "lang string, place long, n long"
    )
    totals = partial_sums.groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    return {
        row["lang"]: np.bincount(row["place_list"], row["n_list"], n_bins)
        for batch in totals.group_by("lang")
        .aggregate([("place", "list"), ("n", "list")])
        .to_batches(1)
        for row in batch.to_pylist()
    }


def _count_features(_: str, text: str) -> Iterator[np.ndarray]:
    return _extract_features(text)


def _find_correct_bits(
    model: LanguageModel, language: str, text: str
) -> Iterator[np.ndarray]:
    yield np.flatnonzero(
        model.bit_margins(text) * model.codes[model.languages.index(language)] > 0
    )


def _fit_classifiers(counts: dict[str, np.ndarray]) -> LanguageModel:
    languages = tuple(sorted(counts))
    codes = build_codewords(len(languages))
    probs = np.array(
        [counts[language] / counts[language].sum() for language in languages]
    ).reshape(-1, _N_FEATURES)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING / _N_FEATURES
    weights = np.empty((_N_FEATURES, codes.shape[1]), np.float32)
    for bit, is_positive in enumerate(codes.T > 0):
        log_odds = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        # Rescale so that the closest languages on either side of the decision boundary average +1 and -1.
        mean_log_odds = probs @ log_odds
        upper = mean_log_odds[is_positive].min()
        lower = mean_log_odds[~is_positive].max()
        weights[:, bit] = (log_odds - (upper + lower) / 2) / max(
            (upper - lower) / 2, 0.01
        )
    return LanguageModel(languages, codes, weights, np.ones_like(codes))
