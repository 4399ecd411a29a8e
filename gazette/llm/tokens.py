"""Batch encoding of texts to token ids within a task, using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gazette.llm.arrays import dictionary_encode, lengths_to_offsets, to_binaries
from gazette.llm.words import byte_lengths, hash_pairs, split_words, iter_strings

# Token ids are serialized as little-endian unsigned 32-bit integers in a single binary value.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-task size limit for cached words and their ids. Frequent words appear early, so entries are never evicted.
MEMORY_BYTES = 12 << 20

# A plain word consists of Latin or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x41, 0x130), *range(0x131, 0x180), *range(0x400, 0x460)]),
    )
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]*)(?P<punctuation>[{_PUNCTUATION}]*)$"
_SPACING_PROBE = " It's  a\tsmall\r\ntest,\x0bof 12\x0cwords . "


class _WordCache:
    """Cache of token ids per word, indexed by a sorted hash array. Lookups compare the word to guard against collisions.

    The index takes 12 bytes per word and is reused, whereas a hash table would be rebuilt for each batch of texts.
    """

    def __init__(self):
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        # Sentinel entry that keeps every binary search result in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words. Cache misses are encoded, and cached if they fit the size limit."""
        hashes = _hash_word_ends(words)
        indices = np.empty(len(words), np.int32)
        # Search in ascending order for CPU cache locality.
        order = np.argsort(hashes)
        indices[order] = self._places[np.searchsorted(self._hashes, hashes[order])]
        is_miss = pc.not_equal(self._words.take(indices), words)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        if (
            sum(arr.nbytes for arr in (self._words, self._ids, new_words, new_ids))
            <= MEMORY_BYTES
        ):
            self._remember(new_words, new_ids, hashes[np.asarray(is_miss)])
        return pc.replace_with_mask(self._ids.take(indices), is_miss, new_ids)

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(
            self._places, insertion_points, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])


class TextEncoder:
    """Encodes texts without special tokens, using two fast paths when probing shows that they produce the same ids.

    A tokenizer that discards whitespace encodes words independently, so each word is encoded once and cached. If it
    also normalizes letters independently, runs of letters are passed directly to its model, saving most of the time.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, and every extra thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encodes_apart(_SPACING_PROBE, _SPACING_PROBE.split())
        self._spelling = self._letter_spelling()
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. A null text produces no tokens."""
        if not self._by_word:
            return _pack_token_ids(map(self._ids, iter_strings(texts))).to_pylist()
        words, word_counts = split_words(texts)
        dict_encoded = dictionary_encode(words.cast(pa.string()))
        ids = self._memory.ids_of(dict_encoded.dictionary, self._encode_words)
        ids_per_text = pa.LargeListArray.from_arrays(
            lengths_to_offsets(word_counts), ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._spelling:
            return _pack_token_ids(map(self._ids, iter_strings(words)))
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        letter_runs = letters.fill_null("").to_numpy(zero_copy_only=False)
        letter_ids = _pack_token_ids(
            [token.id for token in tokenize(run.translate(char_map))] if run else ()
            for run in letter_runs
        )
        remainders = pc.dictionary_encode(pc.coalesce(punctuation, words))
        remainder_ids = _pack_token_ids(
            map(self._ids, iter_strings(remainders.dictionary))
        ).take(remainders.indices)
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _letter_spelling(self) -> dict[int, str] | None:
        """Map each letter to its normalized, pre-tokenized form, or return None if that form is context-dependent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or not all(word.strip(_LETTERS + _PUNCTUATION) for word in added_tokens)
        ):
            return None

        def preprocess(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {ord(letter): "".join(preprocess(letter)) for letter in _LETTERS}
        splits_punctuation = self._encodes_apart(
            _LETTERS + _PUNCTUATION, [_LETTERS, _PUNCTUATION]
        )
        return (
            char_map
            if splits_punctuation
            and preprocess(_LETTERS) == [_LETTERS.translate(char_map)]
            else None
        )

    def _encodes_apart(self, text: str, parts: list[str]) -> bool:
        return self._ids(text) == [
            token_id for part in parts for token_id in self._ids(part)
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _hash_word_ends(words: pa.Array) -> np.ndarray:
    """Compute a vectorized hash of each word's length and up to eight bytes from each end."""
    lengths = byte_lengths(words).astype(np.int64)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )[0].as_py()
    uint64_view = np.ndarray(
        len(joined) + 9, "<u8", bytes(8) + joined + bytes(8), strides=1
    )
    offsets = lengths_to_offsets(lengths)
    excess_bits = 8 * np.maximum(8 - lengths, 0).astype(np.uint64)
    prefixes = uint64_view[offsets[:-1] + 8] << excess_bits
    suffixes = uint64_view[offsets[1:]] >> excess_bits
    return hash_pairs(hash_pairs(lengths, prefixes), suffixes)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, end_offsets = array("I"), array("q")
    for id_list in id_lists:
        ids.extend(id_list)
        end_offsets.append(len(ids))
    return to_binaries(
        np.asarray(ids, TOKEN_ID_DTYPE),
        np.diff(np.asarray(end_offsets, np.int64), prepend=0),
    )
