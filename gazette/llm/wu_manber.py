"""The Wu-Manber search for many patterns at once, over integer symbols, inside a task."""

from collections.abc import Iterator

import numpy as np

from gazette.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
)
from gazette.llm.words import hash_pairs

# The text is scanned in lanes of this many symbols, whose cursors all advance in one array operation.
_LANE = 256

# How many pairs of a position and a pattern are compared at once.
_COMPARISONS = 1 << 20


class ShiftTable:
    """How far the scan may advance after each block of symbols, for patterns of at least ``window`` symbols.

    The shortest pattern sets the length of the scanned window and so the longest shift, which is why
    patterns of very different lengths belong in different tables. Tables of one size merge by their minimum.
    """

    def __init__(self, window: int, n_patterns: int, most_bits: int = 26):
        self.window = window
        self._block = min(window, 3 if window >= 8 else 2)
        self._n_blocks = window - self._block + 1
        self._mask = (1 << int(np.clip(np.log2(n_patterns) + 5, 12, most_bits))) - 1
        self.shifts = np.full(
            self._mask + 1, self._n_blocks, np.min_scalar_type(self._n_blocks)
        )

    def add(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        """A block allows the shift that aligns it with its last place in any pattern, or a full one."""
        for shift in range(self._n_blocks):
            slots = (
                self._block_hashes(symbols, starts + self.window - shift) & self._mask
            )
            self.shifts[slots] = np.minimum(self.shifts[slots], shift)

    def unskippable(self, text: np.ndarray) -> np.ndarray:
        """The starts of the windows whose last block allows no shift. ``text`` must end with a 0."""
        cursors = np.arange(self.window, len(text), _LANE)
        lane_ends = np.minimum(cursors + _LANE, len(text))
        found = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(text, cursors) & self._mask]
            found.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            running = cursors < lane_ends
            cursors = cursors[running]
            lane_ends = lane_ends[running]
        return np.concatenate(found) - self.window

    def bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The hash of a window's last block names its bucket, and that of its first block divides the bucket."""
        suffixes = self._block_hashes(symbols, starts + self.window)
        return hash_pairs(
            suffixes, self._block_hashes(symbols, starts + self._block) + self.window
        )

    def _block_hashes(self, symbols: np.ndarray, stops: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(stops), np.int64)
        for back in range(self._block, 0, -1):
            hashes = hash_pairs(hashes, symbols[stops - back].astype(np.int64))
        return hashes


class PatternSet:
    """Patterns given as ranges of ``symbols``, none of which is 0, with their shift table and their buckets."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._symbols = symbols
        self._starts = starts
        self._lengths = lengths
        self.table = ShiftTable(int(lengths.min()), len(starts))
        self.table.add(symbols, starts)
        keys = self.table.bucket_keys(symbols, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of the positions at which patterns occur, and their numbers. ``text`` must end with a 0."""
        positions = self.table.unskippable(text)
        keys = self.table.bucket_keys(text, positions)
        firsts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - firsts
        for part in portions(sizes, _COMPARISONS):
            patterns = self._by_bucket[expand_ranges(firsts[part], sizes[part])]
            yield self._confirmed(
                text, np.repeat(positions[part], sizes[part]), patterns
            )

    def _confirmed(
        self, text: np.ndarray, positions: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        for step in range(self._lengths[patterns].max(initial=0)):
            within = np.minimum(step, self._lengths[patterns] - 1)
            same = (
                text[positions + within]
                == self._symbols[self._starts[patterns] + within]
            )
            positions = positions[same]
            patterns = patterns[same]
        return positions, patterns


def get_pattern_windows(
    counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The patterns in consecutive texts of so many symbols: the number of each one's text, its start and its length."""
    n_windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    rows = lengths_to_segment_ids(n_windows)
    return (
        rows,
        expand_ranges(lengths_to_offsets(counts)[:-1], n_windows),
        np.minimum(counts, window)[rows],
    )


def get_scan_lengths(lengths: np.ndarray, window: int) -> np.ndarray:
    """Which table each pattern belongs in: that for whole windows, or that for the power of two up to its length."""
    return np.where(lengths == window, window, 1 << np.log2(lengths).astype(np.int64))
