"""Per-task routines for depth-limited radix sorting of suffixes: leading digit computation and subsequent passes."""

import numpy as np

from gazette.llm.arrays import expand_ranges

DIGIT_BYTES = 8

# Odd base of the polynomial rolling hash, modulo 2**64. Collisions affect performance but not correctness.
_HASH_BASE = 0x9E3779B97F4A7C15

# Suffixes per chunk when computing leading digits, sized so that the working arrays fit in the CPU cache.
_STRIDE = 1 << 15


def sort_suffixes(
    data: bytes, starts: np.ndarray, is_boundary: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, within buckets starting at ``is_boundary``.

    Returns the sort order and a mask marking the start of each group of suffixes with equal prefixes. Each pass
    reads one digit, most significant first, and splits the groups whose digits differ. Singleton groups are already
    sorted and are excluded from later passes. Every suffix must be at least ``depth`` bytes long.
    """
    digit_at = np.ndarray(
        len(data), ">u8", data + bytes(DIGIT_BYTES), strides=1
    ).astype(np.uint64)
    order = np.arange(len(starts))
    is_boundary = is_boundary.copy()
    ranks = order.copy()
    cursors = starts.copy()
    is_first = is_boundary.copy()
    for offset in range(0, depth, DIGIT_BYTES):
        if not len(ranks):
            break
        digits = digit_at[offset:].take(cursors) >> 8 * max(
            0, offset + DIGIT_BYTES - depth
        )
        if not len(
            mismatches := np.flatnonzero((digits[1:] != digits[:-1]) & ~is_first[1:])
        ):
            continue
        bounds = np.append(np.flatnonzero(is_first), len(ranks))
        groups = np.unique(np.searchsorted(bounds, mismatches, "right") - 1)
        group_sizes = bounds[groups + 1] - bounds[groups]
        members = expand_ranges(bounds[groups], group_sizes)
        sorted_members = members[
            _argsort_by_group_and_digit(group_sizes, digits[members])
        ]
        order[ranks[members]], cursors[members] = (
            order[ranks[sorted_members]],
            cursors[sorted_members],
        )
        new_group_starts = members[1:][
            digits[sorted_members[1:]] != digits[sorted_members[:-1]]
        ]
        is_first[new_group_starts] = is_boundary[ranks[new_group_starts]] = True
        is_tied = ~(is_first & np.append(is_first[1:], True))
        ranks = ranks[is_tied]
        cursors = cursors[is_tied]
        is_first = is_first[is_tied]
    return order, is_boundary


def _argsort_by_group_and_digit(
    group_sizes: np.ndarray, digits: np.ndarray
) -> np.ndarray:
    groups = np.repeat(
        np.arange(len(group_sizes), dtype=np.min_scalar_type(len(group_sizes))),
        group_sizes,
    )
    digit_order = np.argsort(digits)
    return digit_order[np.argsort(groups[digit_order], kind="stable")]


def leading_digits(
    data: bytes, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and leading digit of each run of suffixes that share an anchor (minimizer).

    A suffix's anchor is the substring of ``anchor_bytes`` bytes with the lowest hash in its first ``depth`` bytes,
    taking the leftmost on ties. That hash is its leading digit, so suffixes with equal prefixes get the same digit.
    Suffixes in the same run never have equal prefixes, because the anchor is at a different offset in each.
    """
    byte_values = np.frombuffer(data, np.uint8)
    window_size = depth - anchor_bytes + 1
    powers, inverse_powers, positions = _tables(_STRIDE + depth)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    run_starts, anchors, digits = [], [], []
    for start in range(0, len(byte_values) - depth + 1, _STRIDE):
        chunk = byte_values[start : start + _STRIDE + depth - 1]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= inverse_powers[: len(hashes)]
        minima = _sliding_minima(
            hashes & ~position_mask | positions[: len(hashes)], window_size
        )
        change_points = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        anchor_offsets = (minima[change_points] & position_mask).astype(np.int64)
        run_starts.append(start + change_points)
        anchors.append(start + anchor_offsets)
        digits.append(hashes[anchor_offsets].view(np.int64))
    is_new_anchor = np.diff(np.concatenate(anchors), prepend=-1) != 0
    return (
        np.concatenate(run_starts)[is_new_anchor],
        np.concatenate(digits)[is_new_anchor],
    )


def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return powers of the hash base (from exponent 2) and its modular inverse (from 1), and zero-based positions."""
    powers, inverse_powers = (
        np.cumprod(np.full(length + 1, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers[1:], inverse_powers[:-1], np.arange(length, dtype=np.uint64)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
