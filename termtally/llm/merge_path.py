"""Align two tokenizations of the same bytes using Merge Path (Odeh et al., 2012).

Merging the two lists of token end offsets traces a monotonic path through the grid of token pairs,
and the cells on that path give the overlapping pairs. Each step crosses one diagonal of the grid,
and a binary search finds the intersection without traversing the path. This splits the path into
*partitions* with equal step counts, however skewed the text or list lengths are. The partitions
are independent and advance in lockstep, with each step vectorized in NumPy.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_PARTITION = 64
END_SENTINEL = np.iinfo(np.int64).max


class Overlaps(NamedTuple):
    """Overlapping token pairs, in order: their indices and whether they end at the same offset."""

    a: np.ndarray
    b: np.ndarray
    end_together: np.ndarray


def find_diagonal_intersections(
    ends_a: np.ndarray, ends_b: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count A's offsets among the first ``d`` merged. Ties favour A."""
    low = np.maximum(diagonals - len(ends_b), 0)
    high = np.minimum(diagonals, len(ends_a))
    while len(active_idx := np.flatnonzero(low < high)):
        mid = (low[active_idx] + high[active_idx]) // 2
        takes_a = ends_a[mid] <= ends_b[diagonals[active_idx] - mid - 1]
        low[active_idx[takes_a]] = mid[takes_a] + 1
        high[active_idx[~takes_a]] = mid[~takes_a]
    return low


def find_overlaps(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    steps_per_partition: int = STEPS_PER_PARTITION,
) -> Overlaps:
    """Find all token overlaps. End offsets must strictly increase and share their final value."""
    n_steps = len(ends_a) + len(ends_b)
    diagonals = np.arange(0, n_steps, steps_per_partition)
    cursor_a = find_diagonal_intersections(ends_a, ends_b, diagonals)
    cursor_b = diagonals - cursor_a
    # The last partition runs past the end of both lists; its extra output is truncated below.
    ends_a = np.append(ends_a, END_SENTINEL)
    ends_b = np.append(ends_b, END_SENTINEL)
    indices_a = np.empty((steps_per_partition, len(diagonals)), np.int64)
    ties = np.empty(indices_a.shape, bool)
    for step in range(steps_per_partition):
        end_a = ends_a.take(cursor_a, mode="clip")
        end_b = ends_b.take(cursor_b, mode="clip")
        indices_a[step], ties[step] = cursor_a, end_a == end_b
        takes_a = end_a <= end_b
        cursor_a += takes_a
        cursor_b += ~takes_a
    indices_a = indices_a.T.ravel()[:n_steps]
    ties = ties.T.ravel()[:n_steps]
    # Skip the step after a tie: it only consumes B's end offset, and its tokens do not overlap.
    overlap_steps = np.flatnonzero(~np.roll(ties, 1))
    return Overlaps(
        indices_a[overlap_steps],
        overlap_steps - indices_a[overlap_steps],
        ties[overlap_steps],
    )


def find_group_ends(overlaps: Overlaps) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the last A token and the last B token in each group.

    A group is a run of overlaps that closes when both tokens end at the same offset. It can span
    any number of partitions.
    """
    group_ends = np.flatnonzero(overlaps.end_together)
    return overlaps.a[group_ends], overlaps.b[group_ends]
