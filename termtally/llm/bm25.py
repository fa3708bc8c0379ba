"""A BM25 inverted index, searched with block-max WAND (Ding and Suel, 2011).

The search returns every item that meets a score threshold rather than the top k. The threshold is
therefore fixed, and blocks, which cover the same items in every posting list, are independent of
each other. This allows cursor updates to be vectorized across queries and blocks with NumPy.
"""

from typing import NamedTuple

import numpy as np

from termtally.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    runs,
)
from termtally.llm.words import Words

BLOCK_ITEMS = 8
CURSORS_AT_ONCE = 1 << 17
# Floating-point tolerance: upper bounds and scores sum the same values in different orders.
ROUNDING = 1e-9


class Hits(NamedTuple):
    """Matching (query, item) pairs and their scores."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """Collection statistics for BM25. ``df`` is the document frequency of each sorted word hash."""

    n_items: int
    mean_length: float
    hashes: np.ndarray
    df: np.ndarray


class InvertedIndex:
    """Posting lists for a set of items. Scores are normalized by each item's score against itself.

    A term's postings in each block are stored as a bitmask of items, with their maximum weight.
    """

    def __init__(
        self,
        items: Words,
        stats: CollectionStats | None = None,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        """Build the index. If ``items`` is a shard, pass the full collection's ``stats``."""
        n_items = len(items.counts)
        self.n_blocks = -(-n_items // BLOCK_ITEMS)
        self.vocabulary, word_term_ids = np.unique(items.hashes, return_inverse=True)
        pairs, tf = np.unique(
            word_term_ids * n_items + sizes_to_parent_indices(items.counts),
            return_counts=True,
        )
        term_ids, item_ids = np.divmod(pairs, n_items)

        doc_freq = np.bincount(term_ids)
        stats = stats or CollectionStats(
            n_items, items.counts.mean(), self.vocabulary, doc_freq
        )
        global_doc_freq = stats.df[np.searchsorted(stats.hashes, self.vocabulary)]
        idf = np.log1p(
            (stats.n_items - global_doc_freq + 0.5) / (global_doc_freq + 0.5)
        )
        relative_length = items.counts[item_ids] / stats.mean_length
        weights = (
            idf[term_ids] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * relative_length))
        )
        self._weights = weights / np.bincount(item_ids, weights)[item_ids]
        self._term_max = np.maximum.reduceat(
            self._weights, sizes_to_offsets(doc_freq)[:-1]
        )

        block_starts, _ = runs(term_ids, item_ids // BLOCK_ITEMS)
        self._first_posting = block_starts
        self._block = item_ids[block_starts] // BLOCK_ITEMS
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._mask = np.add.reduceat(1 << item_ids % BLOCK_ITEMS, block_starts).astype(
            np.uint16
        )
        self._n_term_blocks = np.bincount(term_ids[block_starts])
        self._first_term_block = sizes_to_offsets(self._n_term_blocks)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each word hash, or -1 if it is out of vocabulary."""
        indices = np.searchsorted(self.vocabulary[:-1], hashes)
        return np.where(self.vocabulary[indices] == hashes, indices, -1)

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return all hits that score at least ``threshold``, which must be positive.

        The (query, term) pairs must be distinct and sorted by query.
        """
        threshold -= ROUNDING
        is_candidate = np.bincount(queries, self._term_max[terms])[queries] >= threshold
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        starts, n_terms = runs(queries)
        n_cursors = np.add.reduceat(self._n_term_blocks[terms], starts) + self.n_blocks
        hits = [(queries[:0], queries[:0], np.zeros(0))]
        for batch in chunk_by_size(n_cursors, CURSORS_AT_ONCE):
            batch_terms = terms[starts[batch][0] :][: n_terms[batch].sum()]
            for query_indices, items, scores in self._search_blocks(
                n_terms[batch], batch_terms, threshold
            ):
                hits.append((queries[starts[batch]][query_indices], items, scores))
        return Hits(*map(np.concatenate, zip(*hits)))

    def _search_blocks(self, n_terms: np.ndarray, terms: np.ndarray, threshold: float):
        """Prune blocks whose score upper bound is below the threshold, and run WAND on the rest.

        A lane is a (query, block) pair, with one cursor per query term that occurs in the block.
        """
        sizes = self._n_term_blocks[terms]
        cursors = concat_ranges(self._first_term_block[terms], sizes)
        lane_keys = (
            np.repeat(sizes_to_parent_indices(n_terms) * self.n_blocks, sizes)
            + self._block[cursors]
        )
        is_candidate = np.bincount(lane_keys, self._block_max[cursors]) >= threshold
        lanes = np.flatnonzero(is_candidate)
        active = np.flatnonzero(is_candidate[lane_keys])
        cursors = cursors[active]
        lane_indices = (np.cumsum(is_candidate) - 1)[lane_keys[active]]
        remaining_mask = self._mask[cursors]
        while len(cursors):
            # The pivot is the first item where the cumulative upper bound reaches the threshold.
            position = np.bitwise_count(~remaining_mask & (remaining_mask - 1))
            upper_bounds = np.bincount(
                lane_indices * BLOCK_ITEMS + position,
                self._block_max[cursors],
                len(lanes) * BLOCK_ITEMS,
            )
            pivots = (
                upper_bounds.reshape(-1, BLOCK_ITEMS).cumsum(axis=1) < threshold
            ).sum(axis=1)
            pivot_bit = (1 << pivots).astype(np.uint16)[lane_indices]
            remaining_mask &= ~(pivot_bit - 1)

            at_pivot = np.flatnonzero(remaining_mask & pivot_bit)
            posting_offsets = np.bitwise_count(
                self._mask[cursors[at_pivot]] ^ remaining_mask[at_pivot]
            )
            weights = self._weights[
                self._first_posting[cursors[at_pivot]] + posting_offsets
            ]
            scores = np.bincount(lane_indices[at_pivot], weights, len(lanes))
            hit_indices = np.flatnonzero(scores >= threshold)
            query_indices, blocks = np.divmod(lanes[hit_indices], self.n_blocks)
            yield query_indices, blocks * BLOCK_ITEMS + pivots[hit_indices], scores[
                hit_indices
            ]

            remaining_mask &= ~pivot_bit
            active = np.flatnonzero(remaining_mask)
            cursors = cursors[active]
            lane_indices = lane_indices[active]
            remaining_mask = remaining_mask[active]
