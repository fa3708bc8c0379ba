"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator, Sequence

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def get_lengths(items: Sequence) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements with equal keys."""
    n = len(keys[0])
    is_run_start = np.zeros(n, bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=n)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. For integers, sorting is faster than hashing."""
    sorted_values = np.sort(values)
    return sorted_values[runs(sorted_values)[0]]


def group_indices_by_key(keys: np.ndarray, least: int = 1) -> Iterator[np.ndarray]:
    """Yield the indices of each key that occurs at least ``least`` times."""
    order = np.argsort(keys, kind="stable")
    starts, sizes = runs(keys[order])
    for start, size in zip(starts[sizes >= least], sizes[sizes >= least]):
        yield order[start : start + size]


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-padded, little-endian uint64 at each byte offset, including the end offset."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
