"""A small byte-level convolutional network for text classification, implemented in NumPy.

    bytes -> convolution -> max pooling per chunk -> hidden layer -> mean over chunks -> logit

Chunks are two blocks long with a stride of one block, so they overlap by half and cover the whole
text. Max pooling runs per block first, so each byte is convolved only once. The hidden layer also
receives the absolute difference between the maxima of a chunk's two blocks: in repetitive text,
these maxima are equal regardless of vocabulary.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from termtally.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    get_lengths,
)

BLOCK = 128
FILTER_WIDTH = 5
N_FILTERS = 32
N_HIDDEN = 32
BLOCKS_PER_BATCH = 24
WEIGHT_INIT_SCALE = 0.15
# Approximate maximum activation of a newly initialized filter on a chunk of prose.
TYPICAL_MAX_ACTIVATION = 0.8
# Adam's epsilon: for gradients below this value, the update is proportional to the gradient.
FILTER_DAMPING = 1e-2
HEAD_DAMPING = 1e-4
# This byte never occurs in valid UTF-8.
PADDING = b"\xff"


class ByteCNN(NamedTuple):
    """Model weights. ``filters[k, byte]`` holds each filter's weight for a byte at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        batch = _PaddedBatch(texts)
        block_max, _ = _max_pool_blocks(self.filters, batch)
        return _sigmoid(_forward_head(self, batch, block_max)[-1].astype(np.float64))


class _PaddedBatch:
    """A batch of concatenated texts, each padded to a whole number of blocks."""

    def __init__(self, texts: Sequence[bytes]):
        n_blocks = np.maximum(-(-get_lengths(texts) // BLOCK), 2)
        sizes = n_blocks * BLOCK + FILTER_WIDTH - 1
        padded = [text.ljust(n, PADDING) for text, n in zip(texts, sizes.tolist())]
        self.data = np.frombuffer(b"".join(padded), np.uint8)
        self.block_starts = np.repeat(
            sizes_to_offsets(sizes)[:-1], n_blocks
        ) + BLOCK * concat_ranges(0, n_blocks)
        self.n_chunks = n_blocks - 1
        self.first_blocks = concat_ranges(
            sizes_to_offsets(n_blocks)[:-1], self.n_chunks
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _max_pool_blocks(filters: np.ndarray, batch: _PaddedBatch, locate: bool = False):
    """Return each filter's maximum activation per block and, if ``locate``, its start offset."""
    block_max = np.empty((len(batch.block_starts), filters.shape[-1]), filters.dtype)
    max_positions = np.empty(block_max.shape, np.int64) if locate else None
    positions = np.arange(BLOCK, dtype=np.uint8)[:, None, None]
    for first_block in range(0, len(block_max), BLOCKS_PER_BATCH):
        blocks = slice(first_block, first_block + BLOCKS_PER_BATCH)
        starts = batch.block_starts[blocks]
        block_bytes = batch.data[
            np.arange(BLOCK + FILTER_WIDTH - 1)[:, None] + starts
        ].astype(np.intp)
        activations = filters[0].take(block_bytes[:BLOCK], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += filters[offset].take(
                block_bytes[offset : offset + BLOCK], axis=0
            )
        block_max[blocks] = activations.max(axis=0)
        if locate:
            max_positions[blocks] = starts[:, None] + (
                (activations == block_max[blocks]) * positions
            ).max(axis=0)
    return block_max, max_positions


def _forward_head(network: ByteCNN, batch: _PaddedBatch, block_max: np.ndarray):
    """Return the activations of each layer after the convolution, ending with the logits."""
    first = block_max[batch.first_blocks]
    second = block_max[batch.first_blocks + 1]
    pooled = np.hstack(
        [np.maximum(first, second) - TYPICAL_MAX_ACTIVATION, np.abs(first - second)]
    )
    hidden = np.tanh(
        np.einsum("cf,fh->ch", pooled, network.hidden) + network.hidden_bias
    )
    means = (
        np.add.reduceat(hidden, sizes_to_offsets(batch.n_chunks)[:-1])
        / batch.n_chunks[:, None]
    )
    return (
        pooled,
        hidden,
        means,
        (means * network.output).sum(axis=1) + network.output_bias,
    )


def compute_gradients(
    network: ByteCNN, texts: Sequence[bytes], targets: np.ndarray
) -> ByteCNN:
    """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
    batch = _PaddedBatch(texts)
    block_max, max_positions = _max_pool_blocks(network.filters, batch, locate=True)
    pooled, hidden, means, logits = _forward_head(network, batch, block_max)

    d_logits = (_sigmoid(logits) - targets) / len(texts)
    d_chunks = (d_logits / batch.n_chunks)[sizes_to_parent_indices(batch.n_chunks)]
    d_hidden = d_chunks[:, None] * network.output * (1 - hidden**2)
    d_chunk_max, d_abs_diff = np.hsplit(
        np.einsum("ch,fh->cf", d_hidden, network.hidden), 2
    )
    first = batch.first_blocks
    d_block_max = np.zeros(block_max.shape)
    diff_sign = np.sign(block_max[first] - block_max[first + 1])
    d_block_max[first] += d_chunk_max * (diff_sign >= 0) + d_abs_diff * diff_sign
    d_block_max[first + 1] += d_chunk_max * (diff_sign < 0) - d_abs_diff * diff_sign

    # Max pooling propagates gradients only to the bytes that produced each block's maximum.
    weight_indices = (
        batch.data[max_positions + offset].astype(np.intp) * N_FILTERS
        + np.arange(N_FILTERS)
        for offset in range(FILTER_WIDTH)
    )
    d_filters = [
        np.bincount(idx.ravel(), d_block_max.ravel(), 256 * N_FILTERS)
        for idx in weight_indices
    ]
    return ByteCNN(
        np.reshape(d_filters, network.filters.shape),
        np.einsum("cf,ch->fh", pooled, d_hidden),
        d_hidden.sum(axis=0),
        d_logits @ means,
        d_logits.sum(keepdims=True),
    )


def init_network(rng: np.random.Generator) -> ByteCNN:
    """Initialize random weights and a zero output layer, so every text has probability 0.5."""
    weights = (
        rng.normal(0, WEIGHT_INIT_SCALE, (FILTER_WIDTH, 256, N_FILTERS)),
        rng.normal(0, 0.05, (2 * N_FILTERS, N_HIDDEN)),
        np.zeros(N_HIDDEN),
        np.zeros(N_HIDDEN),
        np.zeros(1),
    )
    return ByteCNN(*(array.astype(np.float32) for array in weights))


def _rotate_randomly(text: bytes, rng: np.random.Generator) -> bytes:
    start = rng.integers(len(text) + 1)
    return text[start:] + text[:start]


def fit(
    texts: Sequence[bytes],
    targets: Sequence[float],
    n_steps: int = 600,
    batch_bytes: int = 96 << 10,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteCNN:
    """Train with Adam on shuffled batches of whole texts, decaying the learning rate to zero.

    Two measures prevent overfitting on small samples. Filter updates are damped, so byte patterns
    shared by many texts outweigh words specific to one text. Each text is also rotated by a new
    random offset every time it is sampled, which shifts its chunk boundaries.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    sizes = get_lengths(texts) + 2 * BLOCK
    targets = np.asarray(targets, float)
    batches = []
    moments = [(np.zeros(array.shape), np.zeros(array.shape)) for array in network]
    for step in range(1, n_steps + 1 if len(texts) else 0):
        if not batches:
            order = rng.permutation(len(texts))
            batches = [
                order[chunk] for chunk in chunk_by_size(sizes[order], batch_bytes)
            ]
        batch = batches.pop()
        grads = compute_gradients(
            network, [_rotate_randomly(texts[i], rng) for i in batch], targets[batch]
        )
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / n_steps))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            epsilon = FILTER_DAMPING if weights is network.filters else HEAD_DAMPING
            weights -= step_size * first_moment / (np.sqrt(second_moment) + epsilon)
    return network
