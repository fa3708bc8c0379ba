"""Tests for the byte-level CNN classifier: gradients, inference and training data sampling."""

import math
import random

import numpy as np
import pytest

from termtally.llm import byte_cnn, quality_classifier
from termtally.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    score_quality,
)
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, prose, table, make_docs_df


def spoiled(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def network():
    rng = random.Random(1)
    texts = [
        (str if i % 4 else spoiled)(prose(rng, rng.randint(5, 150))) for i in range(200)
    ]
    return byte_cnn.fit(
        [t.encode() for t in texts], [i % 4 > 0 for i in range(200)], n_steps=80
    )


def reference_forward_pass(network, text):
    filters, hidden_weights, hidden_bias, output_weights, (logit,) = (
        array.tolist() for array in network
    )
    block_size = byte_cnn.BLOCK
    width = byte_cnn.FILTER_WIDTH
    n_blocks = max(2, math.ceil(len(text) / block_size))
    padded = text.ljust(n_blocks * block_size + width, byte_cnn.PADDING)

    def max_pool(block_index, f):
        starts = range(block_index * block_size, (block_index + 1) * block_size)
        return max(
            sum(filters[k][padded[start + k]][f] for k in range(width))
            for start in starts
        )

    maxima = [
        [max_pool(block_index, f) for f in range(byte_cnn.N_FILTERS)]
        for block_index in range(n_blocks)
    ]
    for left, right in zip(maxima, maxima[1:]):
        pooled = [
            max(a, b) - byte_cnn.TYPICAL_MAX_ACTIVATION for a, b in zip(left, right)
        ]
        pooled += [abs(a - b) for a, b in zip(left, right)]
        for unit, bias in enumerate(hidden_bias):
            activation = math.tanh(
                bias + sum(x * row[unit] for x, row in zip(pooled, hidden_weights))
            )
            logit += activation * output_weights[unit] / (n_blocks - 1)
    return 1 / (1 + math.exp(-logit))


def test_probabilities_match_reference_forward_pass():
    rng = np.random.default_rng(6)
    initial_network = byte_cnn.init_network(rng)
    network = byte_cnn.ByteCNN(
        *(array + rng.normal(0, 0.1, array.shape) for array in initial_network)
    )
    texts = [rng.bytes(n) for n in (0, 1, 127, 128, 256, 257, 3500)]
    expected = [reference_forward_pass(network, text) for text in texts]
    assert network.probabilities(texts) == pytest.approx(expected, abs=1e-12)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    targets = np.array([1.0, 0.0, 1.0])
    initial_network = byte_cnn.init_network(rng)
    network = byte_cnn.ByteCNN(
        *(array + rng.normal(0, 0.1, array.shape) for array in initial_network)
    )
    texts = [rng.bytes(700), rng.bytes(90), b""]

    def compute_loss():
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).mean()

    for weights, gradients in zip(
        network, byte_cnn.compute_gradients(network, texts, targets)
    ):
        step = rng.normal(0, 1e-8, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradients * step).sum(), rel=1e-3, abs=1e-14
        )


def test_noise_anywhere_in_long_text_lowers_score(network):
    clean = prose(random.Random(3), 20_000)
    noise = spoiled(clean[:3000])
    texts = [
        clean,
        noise + clean,
        clean[:50_000] + noise + clean[50_000:],
        clean + noise,
    ]
    clean_score, *noisy_scores = network.probabilities(
        [text.encode() for text in texts]
    )
    assert max(noisy_scores) < clean_score


def test_learns_noise_marker_from_few_examples_without_overfitting_to_words():
    rng = random.Random(5)

    def make_examples(n):
        is_clean = np.arange(n) % 8 > 0
        texts = [
            prose(rng, 60).replace(" ", " " if clean else " | ") for clean in is_clean
        ]
        return [text.encode() for text in texts], is_clean

    network = byte_cnn.fit(*make_examples(32))
    texts, is_clean = make_examples(400)
    predictions = network.probabilities(texts) >= quality_classifier.THRESHOLD
    assert (predictions == is_clean).all()


def test_scores_depend_only_on_text(spark, network):
    rng = random.Random(4)
    clean_rows = [(i, prose(rng, 60)) for i in range(20)]
    rows = [*make_edge_case_texts(), *clean_rows]
    expected_scores = [
        network.probabilities([(text or "").encode()]).item() for _, text in rows
    ]
    actual = score_quality(make_docs_df(spark, rows), network).collect()
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-6)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    noisy_rows = [(i, spoiled(text)) for i, text in clean_rows]
    assert_rows(
        filter_by_quality(make_docs_df(spark, clean_rows + noisy_rows), network),
        clean_rows,
    )


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit", lambda *sample, seed: dict(zip(*sample))
    )
    rows = [(i, f"{i:03}" * 10) for i in range(100)]
    docs = make_docs_df(
        spark, rows * 2 + [(None, "no id"), (100, "x" * 999), (101, None)]
    )
    label_rows = [(i, 1) for i in range(1, 102)] + [
        (1, 0),
        (0, None),
        (None, 1),
        (500, 1),
    ]
    labels = table(spark, "labels", label_rows)
    labels_by_text = {text.encode(): 1.0 for _, text in rows[1:]} | {
        b"001" * 10: 0.5,
        b"": 1.0,
    }
    assert fit_quality_model(docs, labels) == labels_by_text | {b"x" * 999: 1.0}
    assert len(fit_quality_model(docs, labels, max_rows=7)) == 7
    sample = fit_quality_model(docs, labels, max_bytes=320)
    assert sum(map(len, sample)) == 300 and sample.items() <= labels_by_text.items()


def test_model_fit_without_labels_accepts_all_documents(spark):
    docs = make_docs_df(spark, [(1, "text"), (2, None)])
    network = fit_quality_model(docs, table(spark, "labels", []))
    assert_rows(score_quality(docs, network), [(1, "text", 0.5, 1), (2, None, 0.5, 1)])
