"""Word shingling, MinHash signatures, and clustering by exact Jaccard similarity."""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np

from termtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    sizes_to_parent_indices,
    chunk_by_size,
    runs,
    mix64,
    get_lengths,
)
from termtally.llm.words import ngrams, split_words

SKETCH_SIZE = 128
HASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
SHINGLES_PER_BATCH = 1024
BYTES_PER_BATCH = 1 << 19

# Takes candidate indices and returns a function mapping a query index to a mask of its matches.
Comparator = Callable[[np.ndarray], Callable[[int], np.ndarray]]


def build_shingle_sets(texts: Sequence[bytes], n: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text, after ASCII lowercasing.

    A text with fewer than ``n`` words yields one shingle, and a text with no words yields none.
    """
    shingle_sets = []
    for batch in chunk_by_size(get_lengths(texts), BYTES_PER_BATCH):
        words = split_words([text.lower() for text in texts[batch]])
        offsets = sizes_to_offsets(np.maximum(words.counts - n + 1, 0))
        shingles = np.split(ngrams(words, n).hashes, offsets[1:-1])
        for hashes, start, n_words in zip(
            shingles, sizes_to_offsets(words.counts), words.counts
        ):
            if 0 < n_words < n:
                salts = np.arange(n_words, dtype=np.uint64) * GOLDEN_GAMMA
                hashes = mix64(words.hashes[start : start + n_words] + salts).sum(
                    keepdims=True
                )
            shingle_sets.append(distinct(hashes))
    return shingle_sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature, keeping 16 bits of each of the ``SKETCH_SIZE`` minima."""
    values = shingles.astype(np.uint32) | 1
    minima = np.full(SKETCH_SIZE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_BATCH):
        hashed = values[start : start + SHINGLES_PER_BATCH, None] * HASH_MULTIPLIERS
        np.minimum(minima, hashed.min(axis=0), out=minima)
    return (minima >> 1).astype(np.uint16)


def make_sketch_comparator(sketches: np.ndarray, min_matches: int) -> Comparator:
    """Build a comparator that matches sketches agreeing in at least ``min_matches`` positions."""

    def make_matcher(candidates: np.ndarray) -> Callable[[int], np.ndarray]:
        candidate_sketches = sketches[candidates]
        return (
            lambda query: (candidate_sketches == sketches[query]).sum(
                axis=1, dtype=np.uint8
            )
            >= min_matches
        )

    return make_matcher


def make_jaccard_comparator(sets: Sequence[np.ndarray], threshold: float) -> Comparator:
    """Build a comparator that matches sets whose exact Jaccard similarity meets ``threshold``.

    For any reference set M, A xor B equals (A xor M) xor (B xor M). Near-duplicates differ little
    from the set of shingles that most of them contain, so only their deltas from it are compared.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    shingles = np.concatenate(sets)
    shingles.sort()
    starts, counts = runs(shingles)
    vocabulary = shingles[starts]
    sizes = get_lengths(sets)
    majority = vocabulary[2 * counts > len(sets)]
    deltas = [
        vocabulary.searchsorted(np.setxor1d(s, majority, assume_unique=True))
        for s in sets
    ]

    def make_matcher(candidates: np.ndarray) -> Callable[[int], np.ndarray]:
        candidate_deltas = [deltas[candidate] for candidate in candidates]
        delta_sizes = get_lengths(candidate_deltas)
        flat_deltas = np.concatenate(candidate_deltas)
        parent_indices = sizes_to_parent_indices(delta_sizes)

        def is_similar(query: int) -> np.ndarray:
            delta_mask = np.zeros(len(vocabulary), bool)
            delta_mask[deltas[query]] = True
            overlap = np.bincount(
                parent_indices[delta_mask[flat_deltas]], minlength=len(candidates)
            )
            distance = len(deltas[query]) + delta_sizes - 2 * overlap
            size_sum = sizes[query] + sizes[candidates]
            return ratio.denominator * (size_sum - distance) >= ratio.numerator * (
                size_sum + distance
            )

        return is_similar

    return make_matcher


def find_clusters(n: int, comparator: Comparator) -> list[np.ndarray]:
    """Find the connected components of size two or more in the similarity graph of ``n`` items.

    The breadth-first search is exhaustive but skips pairs already known to be connected, so a
    cluster of near-duplicates is resolved in linear time.
    """
    clusters, unvisited = [], np.arange(n)
    while len(unvisited) > 1:
        levels, unvisited = [unvisited[:1]], unvisited[1:]
        while len(levels[-1]) and len(unvisited):
            frontier, reached = levels[-1], np.zeros(len(unvisited), bool)
            if len(frontier) <= len(unvisited):
                for matches in map(comparator(unvisited), frontier):
                    reached |= matches
            else:
                reached[:] = [
                    matches.any() for matches in map(comparator(frontier), unvisited)
                ]
            levels.append(unvisited[reached])
            unvisited = unvisited[~reached]
        if len(levels[1]):
            clusters.append(np.concatenate(levels))
    return clusters
