"""Vectorized tokenization and n-gram hashing over flat arrays within a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gazette.llm.arrays import (
    dictionary_encode,
    expand_ranges,
    lengths_to_offsets,
    portions,
)

# Bytes of text a task processes at once. The derived arrays are about thirty times as large.
BLOCK_BYTES = 3 << 20

# Per-row overhead added to the text size, so that empty rows cannot accumulate without bound.
_ROW_BYTES = 32

# A list of zero-based, half-open word ranges.
SPANS_TYPE = "array<struct<start: long, stop: long>>"

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text, treating null as empty. Spark allows invalid UTF-8, which decodes to replacement characters."""
    return (
        text.as_py().decode(errors="replace")
        for text in texts.fill_null("").cast(pa.large_binary())
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that ``column`` holds up to ``max_bytes`` per batch. Oversized values are not split."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        *full_blocks, last_block = (
            batch[rows]
            for rows in portions(byte_lengths(batch[column]) + _ROW_BYTES, max_bytes)
        )
        yield from full_blocks
        remainder = [last_block]
    yield from remainder


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text (0 for null)."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    counts = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
    is_word = byte_lengths(words) > 0
    if is_word.all():
        return words, counts
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(counts)]
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but lowercase A-Z and split on every non-alphanumeric ASCII character."""
    normalized = [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a hash in place of each word."""
    words, counts = split_words(texts)
    return hash_words(words), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Only distinct words are hashed in Python."""
    words = dictionary_encode(words)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes.view(np.int64)[words.indices.to_numpy()]


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left.view(np.uint64) * _HASH_MULTIPLIERS[0]
    mixed += right.view(np.uint64)
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed.view(np.int64)


def hash_windows(
    hashes: np.ndarray, word_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding window of ``window_size`` words in a text, and the window count per text."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_size += step
    window_counts = np.maximum(word_counts - window_size + 1, 0)
    return (
        hashes[expand_ranges(lengths_to_offsets(word_counts)[:-1], window_counts)],
        window_counts,
    )
