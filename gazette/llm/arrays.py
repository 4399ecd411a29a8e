"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges into a single flat array of integers, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open ranges. ``starts`` must be sorted."""
    if not len(starts):
        return starts, stops
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.append(True, has_gap)], max_stops[np.append(has_gap, True)]


def portions(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``; an oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order. Labels must be non-negative."""
    if len(labels):
        order = np.argsort(
            labels.astype(np.min_scalar_type(labels.max())), kind="stable"
        )
        for indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
            yield int(labels[indices[0]]), indices


def dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode values and release the hash table's memory, which Arrow's pool would withhold from NumPy."""
    encoded = pc.dictionary_encode(values)
    pa.default_memory_pool().release_unused()
    return encoded


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes in order of first appearance."""
    return dictionary_encode(pa.array(values)).indices.to_numpy()


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive segment of an array into one binary value, which Spark treats as opaque bytes."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binaries(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column built by ``to_binaries`` into flat int64 values and per-row lengths."""
    return (
        np.frombuffer(b"".join(column.to_pylist()), np.int64),
        pc.binary_length(column).to_numpy() // 8,
    )


def span_lists(starts: np.ndarray, stops: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an ``array<struct<start, stop>>`` column from consecutive groups of ranges."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), spans
    )
