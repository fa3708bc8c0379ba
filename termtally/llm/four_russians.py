"""Exact integer inner products using the Method of Four Russians (Arlazarov et al., 1970).

Candidates are stored as bit planes, where each byte holds one bit from each of eight consecutive
components. For each group of eight, an anchor has a lookup table with the sums of all 256 subsets
of its components. Indexing that table with a plane's byte gives the anchor's inner product with
those eight bits. The per-plane results are then shifted and added to form the full score, so no
element-wise multiplication is needed.
"""

from typing import NamedTuple

import numpy as np

GROUP_SIZE = 8
N_SUBSETS = 1 << GROUP_SIZE


class BitPlanes(NamedTuple):
    """Bit-packed vectors by (plane, group, vector), made non-negative by subtracting ``offset``."""

    planes: np.ndarray
    offset: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack the rows of a matrix into as many bit planes as its value range requires."""
        offset = int(vectors.min(initial=0))
        shifted = (vectors - offset).T
        n_planes = max(1, int(shifted.max(initial=0)).bit_length())
        bits = ((shifted >> plane & 1).astype(np.uint8) for plane in range(n_planes))
        return cls(
            np.stack([np.packbits(b, axis=0, bitorder="little") for b in bits]), offset
        )


class SubsetSums:
    """Subset-sum lookup tables for a batch of anchors, indexed by (group, subset, anchor)."""

    def __init__(self, anchors: np.ndarray):
        """Build the tables. ``anchors`` has one row per anchor and a multiple of eight columns."""
        # A plane's inner product with an anchor is bounded by the anchor's L1 norm.
        max_l1_norm = int(np.abs(anchors).sum(axis=1).max(initial=0))
        dtype = np.promote_types(np.min_scalar_type(-max_l1_norm - 1), np.int16)
        components = anchors.T.reshape(-1, GROUP_SIZE, len(anchors)).astype(dtype)
        self._tables = np.zeros((len(components), N_SUBSETS, len(anchors)), dtype)
        for bit in range(GROUP_SIZE):
            n_filled = 1 << bit
            self._tables[:, n_filled : 2 * n_filled] = (
                self._tables[:, :n_filled] + components[:, [bit]]
            )

    def scores(self, candidates: BitPlanes) -> np.ndarray:
        """Return the inner product of each candidate (rows) with each anchor (columns).

        If the dimensions differ, the missing groups are treated as zeros.
        """
        _, n_groups, n_candidates = candidates.planes.shape
        shape = n_candidates, self._tables.shape[2]
        scores = np.zeros(shape, np.int64)
        for plane in candidates.planes[::-1]:
            plane_scores = np.zeros(shape, self._tables.dtype)
            for table, subset_masks in zip(self._tables, plane):
                plane_scores += table.take(subset_masks, axis=0)
            scores <<= 1
            scores += plane_scores
        scores += candidates.offset * self._tables[:n_groups, -1].sum(
            axis=0, dtype=np.int64
        )
        return scores
