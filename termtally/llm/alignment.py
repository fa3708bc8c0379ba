"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    indices = [index for index, item in enumerate(left) if item in common]
    a = [left[index] for index in indices]
    b = [item for item in right if item in common]
    return [indices[i] for i in _lcs_indices(a, b, 0)]


def _lcs_indices(a: list[int], b: list[int], offset: int) -> Iterator[int]:
    if a == b or len(a) == 1 and a[0] in b:
        yield from range(offset, offset + len(a))
    elif len(a) > 1 and b:
        middle = len(a) // 2
        forward = _lcs_lengths(a[:middle], b)
        backward = _lcs_lengths(a[middle:][::-1], b[::-1])
        split_index = int(np.argmax(forward + backward[::-1]))
        yield from _lcs_indices(a[:middle], b[:split_index], offset)
        yield from _lcs_indices(a[middle:], b[split_index:], offset + middle)


def _lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    b_array = np.array(b)
    row = np.zeros(len(b) + 1, np.int32)
    for item in a:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (b_array == item)), out=row[1:]
        )
    return row
