"""Tests that sketches and bootstrap estimates stay within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from termtally.operators import sketches
from termtally.operators.bootstrap import bootstrap_metrics
from termtally.operators.diagnostics import approx_margin_quantiles
from termtally.operators.reuse import create_literal_table
from termtally.plans.learning import predict_hashed_terms
from termtally.plans.prediction import predict_documented
from tests.brute_force import Counts, macro_f1
from tests.comparing import assert_rows
from tests.samples import EDGE_CASE_TERMS, documents


@pytest.fixture(scope="module")
def wordy_docs():
    """Generate one class whose vocabulary far exceeds sketch capacity, plus small edge cases."""
    rng = random.Random(1)

    def random_term():
        return f"w{int(rng.paretovariate(0.15))}"

    large_class_docs = [
        (i, "large", [random_term() for _ in range(2000)]) for i in range(100)
    ]
    return [
        *large_class_docs,
        (100, "odd", EDGE_CASE_TERMS),
        (101, "blank", [""]),
        (102, "silent", []),
    ]


def test_approx_vocab_sizes_within_tolerance(spark, wordy_docs):
    term_counts = Counts(wordy_docs).terms
    docs = documents(spark, [*wordy_docs, (103, None, "unlabelled")])
    rows = sketches.approx_vocab_sizes(docs).collect()
    assert len(rows) == 4
    for row in rows:
        assert row.n_tokens == term_counts[row.label].total()
        assert row.est_terms == pytest.approx(len(term_counts[row.label]), rel=0.03)
        assert row.est_all_terms == pytest.approx(
            len(set().union(*term_counts.values())), rel=0.03
        )


def test_approx_frequent_terms_within_tolerance(spark, wordy_docs):
    results = sketches.approx_frequent_terms(documents(spark, wordy_docs)).collect()
    term_counts = Counts(wordy_docs).terms
    totals = {label: counts.total() for label, counts in term_counts.items()}
    frequent_terms = {
        (label, term)
        for label, counts in term_counts.items()
        for term, n in counts.items()
        if n >= 0.005 * totals[label]
    }
    assert frequent_terms <= {(row.label, row.term) for row in results}
    for label, term, estimate, n_tokens in results:
        assert n_tokens == totals[label]
        assert term_counts[label][term] >= 0.004 * n_tokens
        assert abs(estimate - term_counts[label][term]) <= 0.001 * n_tokens


def test_hashed_model_has_bounded_size_and_estimates_vocab_size(spark, wordy_docs):
    n_buckets = 1 << 14
    model = sketches.train_hashed(documents(spark, wordy_docs), n_buckets)
    n_terms = len(Counts(wordy_docs).terms["large"])
    assert model.term_counts.filter("label = 'large'").count() <= n_buckets < n_terms
    estimate = model.class_stats.filter("label = 'large'").first().n_terms
    assert estimate == pytest.approx(n_terms, rel=0.05)


def test_hashed_predictions_closely_match_exact_predictions(spark, data_root):
    exact, hashed = (
        {
            row.doc_id: row.predicted
            for row in query(spark, str(data_root / "sf0.01")).collect()
        }
        for query in (predict_documented, predict_hashed_terms)
    )
    assert hashed.keys() == exact.keys()
    assert len(hashed.items() & exact.items()) >= 0.97 * len(exact)


def test_approx_margin_quantiles_within_tolerance(spark):
    rng, margins = random.Random(1), defaultdict(list)
    rows = [
        (["a", "b", "c"], [rng.gauss(-50, 5) for _ in range(3)]) for _ in range(3000)
    ]
    for labels, scores in rows:
        second_best, best = sorted(scores)[-2:]
        margins[labels[scores.index(best)]].append(best - second_best)
    margins["only"] = [0.0]
    rows += [(["only"], [-3.0]), ([], [])]
    scored_df = create_literal_table(
        spark, rows, "labels array<string>, scores array<double>"
    )
    results = approx_margin_quantiles(scored_df).collect()
    assert {row.predicted: row.n_docs for row in results} == {
        k: len(v) for k, v in margins.items()
    }
    for label, n_docs, *quantiles in results:
        sorted_margins = sorted(margins[label])
        for q, value in zip((0.1, 0.5, 0.9), quantiles):
            low, high = (
                sorted_margins[math.ceil((q + rank_error) * n_docs) - 1]
                for rank_error in (-0.01, 0.01)
            )
            assert low <= value <= high


def test_bootstrap_matches_document_level_resampling(spark):
    confusion_counts = Counter(
        {("a", "a"): 70, ("a", "b"): 9, ("b", "b"): 25, ("b", "x"): 6, ("c", "c"): 1}
    )
    confusion_counts["d", None] = 4
    pairs = list(confusion_counts.elements())
    rng = random.Random(1)
    resamples = [rng.choices(pairs, k=len(pairs)) for _ in range(5000)]
    metrics = {
        "accuracy": lambda sample: sum(a == p for a, p in sample) / len(sample),
        "macro_f1": lambda sample: macro_f1(sample, "abcd"),
    }
    rows = [(*pair, n) for pair, n in confusion_counts.items()]
    counts_df = create_literal_table(
        spark, rows, "actual string, predicted string, n bigint"
    )
    results = bootstrap_metrics(counts_df).collect()
    assert {row.metric for row in results} == metrics.keys()
    for name, estimate, low, high in results:
        bounds = np.percentile(
            [metrics[name](sample) for sample in resamples], [2.5, 97.5]
        )
        assert estimate == pytest.approx(metrics[name](pairs))
        assert [low, high] == pytest.approx(bounds, abs=(bounds[1] - bounds[0]) / 10)
    assert_rows(bootstrap_metrics(counts_df.repartition(3)), results)
    assert_rows(bootstrap_metrics(counts_df.limit(0)), [])
