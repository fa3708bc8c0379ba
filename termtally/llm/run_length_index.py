"""An r-index: a run-length Burrows-Wheeler transform (BWT) with suffix samples at run boundaries.

The index follows Gagie, Navarro and Prezza (2018). Matching statistics are computed in one
streaming pass as in PHONI (Boucher et al., 2021): a pattern is read backwards, and when its match
cannot be extended, the search resumes at the nearest run of the required byte, whose text position
is one of the samples. Patterns are processed together as vectorized lanes of NumPy arrays.
"""

from collections.abc import Sequence

import numpy as np

from termtally.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_view,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    get_lengths,
)

# UTF-8 never uses this byte, so no match crosses from one text into the next.
SEPARATOR = b"\xff"
INITIAL_PREFIX_LENGTH = 7
LANE_BYTES = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, for 9-bit symbols ending in a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    padded = np.pad(symbols, (0, INITIAL_PREFIX_LENGTH))
    keys = np.zeros(n, np.int64)
    for offset in range(INITIAL_PREFIX_LENGTH):
        keys <<= 9
        keys |= padded[offset : offset + n]
    order = np.arange(n)
    tied = np.arange(n)
    rank = np.empty(n, np.int64)
    prefix_length = INITIAL_PREFIX_LENGTH
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        starts, sizes = runs(keys[key_order])
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[order[tied]] * n + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class RunLengthIndex:
    """An r-index over UTF-8 texts. Stores the texts plus a few integers per BWT run."""

    def __init__(self, texts: Sequence[bytes]):
        joined = SEPARATOR.join([*texts, b""])
        self._text_starts = sizes_to_offsets(get_lengths(texts) + 1)
        self._eight_bytes = sliding_uint64_view(joined)
        symbols = np.pad(_bytes_to_symbols(joined), (0, 1))
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]

        self._run_starts, run_lengths = runs(bwt)
        self._run_ends = self._run_starts + run_lengths - 1
        self._heads = bwt[self._run_starts]
        self._start_samples = suffix_array[self._run_starts]
        self._end_samples = suffix_array[self._run_ends]
        self._by_symbol = np.argsort(self._heads, kind="stable")
        self._symbol_keys = (
            self._heads[self._by_symbol].astype(np.int64) << 32 | self._by_symbol
        )
        # The last-to-first (LF) mapping shifts all rows of a run by the same offset.
        self._shifts = -self._run_starts
        self._shifts[self._by_symbol] += sizes_to_offsets(run_lengths[self._by_symbol])[
            :-1
        ]

    @property
    def n_runs(self) -> int:
        """The number of runs of equal bytes in the BWT."""
        return len(self._heads)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self._text_starts[1:-1], positions, "right")

    def matching_statistics(
        self, patterns: Sequence[bytes], cap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of the longest match starting at each pattern byte.

        Lengths are limited to ``cap``. A capped match depends only on the next ``cap`` bytes, so
        long patterns are split into overlapping lanes.
        """
        symbols = _bytes_to_symbols(b"".join(patterns))
        offsets = sizes_to_offsets(get_lengths(patterns))
        n_lanes = np.maximum(-(-(np.diff(offsets) - cap + 1) // LANE_BYTES), 1)
        pattern_idx = sizes_to_parent_indices(n_lanes)
        starts = offsets[pattern_idx] + LANE_BYTES * concat_ranges(0, n_lanes)
        ends = np.minimum(starts + LANE_BYTES + cap - 1, offsets[pattern_idx + 1])
        longest_first = np.argsort(starts - ends)
        n_active = np.cumsum(np.bincount(ends - starts)[:0:-1])[::-1]

        lengths, positions = np.zeros((2, len(symbols)), np.int32)
        cursor = ends[longest_first]
        row, length = np.zeros((2, len(cursor)), np.int64)
        position = self._start_samples[row]
        for n in n_active:
            cursor = cursor[:n] - 1
            row = row[:n]
            position = position[:n]
            length = length[:n]
            self._extend(symbols[cursor], row, position, length)
            np.minimum(length, cap, out=length)
            # Where lanes overlap, the one that has processed more of the pattern writes last.
            lengths[cursor], positions[cursor] = length, position
        return lengths, positions

    def _extend(self, symbol, row, position, length) -> None:
        """Extend each lane's match one byte to the left, in place."""
        run = np.searchsorted(self._run_ends, row)
        mismatched = np.flatnonzero(self._heads[run] != symbol)
        if len(mismatched):
            (
                run[mismatched],
                row[mismatched],
                position[mismatched],
                length[mismatched],
            ) = self._nearest_run(
                symbol[mismatched],
                run[mismatched],
                position[mismatched],
                length[mismatched],
            )
        row += self._shifts[run]
        position -= 1
        length += 1

    def _nearest_run(self, symbol, run, position, length):
        """Select the previous or next run of ``symbol``, whichever preserves the longer match.

        Returns the run, its boundary row, the text position and the match length. The length is
        -1 if the symbol does not occur in any text.
        """
        insert_idx = np.searchsorted(
            self._symbol_keys, symbol.astype(np.int64) << 32 | run
        )
        prev_run = self._by_symbol[insert_idx - 1]
        next_run = self._by_symbol[insert_idx % self.n_runs]
        samples = self._end_samples[prev_run], self._start_samples[next_run]
        prefix_lengths = [
            self._common_prefix(
                position, sample, np.where(self._heads[candidate] == symbol, length, -1)
            )
            for candidate, sample in zip((prev_run, next_run), samples)
        ]
        options = (
            (prev_run, next_run),
            (self._run_ends[prev_run], self._run_starts[next_run]),
            samples,
            prefix_lengths,
        )
        return [
            np.where(prefix_lengths[0] >= prefix_lengths[1], *option)
            for option in options
        ]

    def _common_prefix(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length at positions ``a`` and ``b``, up to ``limit``."""
        lcp = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit > 0)
        while len(active):
            offset = lcp[active]
            diff_bits = (
                self._eight_bytes[a[active] + offset]
                ^ self._eight_bytes[b[active] + offset]
            )
            lcp[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[(diff_bits == 0) & (offset + 8 < limit[active])]
        return np.minimum(lcp, limit)


def _bytes_to_symbols(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8) + np.uint16(1)
