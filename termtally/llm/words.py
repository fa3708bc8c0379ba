"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from termtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64_view,
    sizes_to_parent_indices,
    concat_ranges,
    mix64,
    get_lengths,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Ordered word hashes for a batch of texts. ``counts`` holds the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


class Ngrams(NamedTuple):
    """Word n-gram hashes, each with the index of its source text and of its first word."""

    hashes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray


def split_words(texts: Sequence[bytes]) -> Words:
    """Split UTF-8 texts on ASCII whitespace (space, and tab through carriage return)."""
    buffer = b" ".join([b"", *texts, b""])
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    counts = np.diff(np.searchsorted(starts, sizes_to_offsets(get_lengths(texts) + 1)))
    return Words(_hash_spans(buffer, starts, boundaries[1::2] - starts), counts)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each full span in 8-byte chunks. Most words fit in the first chunk."""
    view = sliding_uint64_view(data)
    heads = view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(heads) + sizes.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tails = (
        view[starts[spans] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    tails = mix64(tails + offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(tails, sizes_to_offsets(n_tail_chunks)[:-1])
    return mix64(hashes)


def ngrams(words: Words, n: int) -> Ngrams:
    """Return all word n-grams that do not cross a text boundary."""
    n_windows = max(len(words.hashes) - n + 1, 0)
    hashes = words.hashes[:n_windows].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += words.hashes[offset : offset + n_windows]
    ngram_counts = np.maximum(words.counts - n + 1, 0)
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], ngram_counts)
    return Ngrams(mix64(hashes[starts]), sizes_to_parent_indices(ngram_counts), starts)


def ngram_coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by the n-grams beginning at ``starts``."""
    covered = np.zeros(n_words, bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered
