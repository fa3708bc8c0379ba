"""Tests for iterative learners and tuners, using brute-force references or held-out accuracy."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from termtally import predict, scorer_for, train
from termtally.operators.corpus import get_latest_reviews
from termtally.operators.discovery import discover_classes
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.mixture import fit_semi_supervised_em
from termtally.operators.offsets import tune_class_offsets
from termtally.operators.reuse import create_literal_table
from termtally.operators.self_training import self_train
from termtally.operators.temperature import fit_temperature
from termtally.plans import learning
from termtally.plans.prediction import predict_documented
from termtally.sources.tables import read_table
from tests.brute_force import Counts, log_sum_exp, macro_f1, winner
from tests.comparing import assert_rows
from tests.samples import documents, stories

LABELS = ["a", "b", "c", "d"]
TRAINING = [*stories(1, [*LABELS, None], 40), (90, "silent", [])]
UNLABELLED = [
    (i, None, tokens) for i, _, tokens in stories(2, [*LABELS, "new"], 80, focus=0.25)
]
SCORED_SCHEMA = "actual string, labels array<string>, scores array<double>"


def counts_to_rows(counts):
    terms = [
        (label, *entry)
        for label in counts.docs
        for entry in counts.terms[label].items()
    ]
    return [row for row in terms if row[2]] + [
        (label, None, n) for label, n in counts.docs.items()
    ]


def test_self_training(spark):
    counts, pseudo_labels = Counts(TRAINING), {}
    for iteration in range(1, 6):
        scored_docs = [
            (i, text, counts.scores(text))
            for i, _, text in UNLABELLED
            if i not in pseudo_labels
        ]
        for doc_id, tokens, scores in scored_docs:
            second, best = sorted(scores.values())[-2:]
            if best - second >= 5:
                pseudo_labels[doc_id] = (doc_id, iteration, winner(scores))
                counts.add(winner(scores), tokens)
    assert len({iteration for _, iteration, _ in pseudo_labels.values()}) > 1

    model, pseudo_labels_df = self_train(
        train(documents(spark, TRAINING)), documents(spark, UNLABELLED)
    )
    assert_rows(pseudo_labels_df, pseudo_labels.values())
    assert_rows(model.to_tally(), counts_to_rows(counts))


def test_self_training_with_single_class_labels_all_documents(spark):
    model = train(documents(spark, [(1, "a", "x")]))
    _, pseudo_labels_df = self_train(
        model, documents(spark, [(7, None, "y"), (8, None, "")])
    )
    assert_rows(pseudo_labels_df, [(7, 1, "a"), (8, 1, "a")])


def test_expectation_maximization(spark, any_size):
    input_docs = [doc for doc in TRAINING if doc[1]] + UNLABELLED
    n_terms = len({token for *_, tokens in input_docs for token in tokens})
    counts, n_iterations = Counts(TRAINING), 3
    for _ in range(n_iterations):
        updated = Counts(TRAINING)
        for *_, tokens in UNLABELLED:
            scores = counts.scores(tokens, n_terms)
            for label, score in scores.items():
                updated.add(
                    label, tokens, math.exp(score - log_sum_exp(scores.values()))
                )
        counts = updated
    final_scores = {
        doc_id: counts.scores(tokens, n_terms) for doc_id, _, tokens in UNLABELLED
    }

    datasets = documents(spark, TRAINING), documents(spark, UNLABELLED)
    counts_df, predictions = fit_semi_supervised_em(*datasets, n_iterations)
    assert_rows(
        predictions, [(i, winner(s), s[winner(s)]) for i, s in final_scores.items()]
    )
    assert_rows(
        counts_df,
        [(label, term, float(n)) for label, term, n in counts_to_rows(counts)],
    )


def test_discovered_clusters_match_true_classes(spark):
    labelled_docs = stories(3, LABELS, 400)
    docs = documents(
        spark, [(doc_id, None, tokens) for doc_id, _, tokens in labelled_docs]
    )
    assignments = {
        row.doc_id: row for row in discover_classes(docs, n_clusters=8).collect()
    }
    assert len(assignments) == len(labelled_docs)

    counts_by_cluster = defaultdict(Counter)
    for doc_id, label, tokens in labelled_docs:
        if len(tokens) >= 8:
            counts_by_cluster[
                assignments[doc_id].cluster, assignments[doc_id].top_terms
            ][label] += 1
    n_majority = sum(
        max(label_counts.values()) for label_counts in counts_by_cluster.values()
    )
    assert n_majority >= 0.9 * sum(
        label_counts.total() for label_counts in counts_by_cluster.values()
    )
    (_, top_terms), label_counts = max(
        counts_by_cluster.items(), key=lambda cluster: cluster[1].total()
    )
    assert top_terms.startswith(label_counts.most_common(1)[0][0])


def test_discovery_matches_reviewed_labels_and_finds_unseen_class(
    spark, data_root, caplog
):
    folder = str(data_root / "sf0.1")
    reviews = get_latest_reviews(read_table(spark, folder, "doc_reviews")).dropna(
        subset=["label"]
    )
    rows = learning.discover_classes(spark, folder).join(reviews, "doc_id").collect()
    assert "still changing" not in caplog.text

    counts_by_cluster = defaultdict(Counter)
    for row in rows:
        counts_by_cluster[row.cluster][row.label] += 1
    assert sum(
        max(label_counts.values()) for label_counts in counts_by_cluster.values()
    ) >= 0.65 * len(rows)
    train_labels = {
        row.label
        for row in read_table(spark, folder, "train_docs")[["label"]].collect()
    }
    [(unseen_label, n_unseen)] = Counter(
        row.label for row in rows if row.label not in train_labels
    ).most_common(1)
    best_cluster = max(
        counts_by_cluster.values(), key=lambda label_counts: label_counts[unseen_label]
    )
    assert (
        best_cluster[unseen_label] >= 0.7 * n_unseen
        and best_cluster[unseen_label] >= 0.5 * best_cluster.total()
    )


def test_membership_equals_leave_one_out_posterior(spark):
    topics = [[f"{topic}{n}" for n in range(12)] for topic in "ab"]
    rows = [(i, None, ["shared", f"own{i}", *topics[i % 2]]) for i in range(8)]
    assignments = discover_classes(
        documents(spark, rows), n_clusters=2, tolerance=1e-4
    ).collect()
    assert {(row.doc_id % 2 == row.cluster) for row in assignments} in ({True}, {False})
    # Each cluster has 4 documents of 14 terms and is smoothed with half of the 112 corpus counts.
    own_score = (
        math.log(3 + 4) + math.log(0.5) + 12 * math.log(3 + 2) - 14 * math.log(42 + 56)
    )
    other_score = (
        math.log(4 + 4) + math.log(0.5) + 12 * math.log(0 + 2) - 14 * math.log(56 + 56)
    )
    log_odds = [math.log(row.membership / (1 - row.membership)) for row in assignments]
    assert log_odds == pytest.approx([own_score - other_score] * 8, abs=0.01)


def test_discovery_memberships_are_unchanged_over_broadcast_budget(spark, configure):
    rows = [(i, None, [*tokens, f"own{i}"]) for i, _, tokens in stories(4, LABELS, 60)]
    docs = documents(spark, [*rows, (999, None, [])])

    def run_discovery():
        assignments = (
            discover_classes(docs, n_clusters=3, max_passes=2)
            .orderBy("doc_id")
            .collect()
        )
        return [(row.cluster, row.top_terms) for row in assignments], [
            row.membership for row in assignments
        ]

    clusters, memberships = run_discovery()
    configure({BROADCAST_SETTING: 600})
    assert run_discovery() == (clusters, pytest.approx(memberships))


def test_fitted_temperature_minimizes_log_loss(spark):
    rng, labels = random.Random(1), ["a", "b", "c"]
    rows = [
        ("a", labels, [rng.gauss(mean, 20) for mean in (25, 0, 0)]) for _ in range(300)
    ]
    rows.append(("b", labels, [-3e5, -3e5 - 900, -4e5]))

    def log_loss(t):
        return fmean(
            log_sum_exp([score / t for score in scores])
            - scores[labels.index(actual)] / t
            for actual, _, scores in rows
        )

    unseen_label_row = ("x", labels, [0.0, 1.0, 2.0])
    fit = fit_temperature(
        create_literal_table(spark, [*rows, unseen_label_row], SCORED_SCHEMA)
    ).first()
    assert fit.n_docs == len(rows)
    assert (fit.loss_before, fit.loss_after) == pytest.approx(
        (log_loss(1), log_loss(fit.temperature))
    )
    assert fit.loss_after < min(
        log_loss(fit.temperature * factor) for factor in (0.99999, 1.00001)
    )


@pytest.mark.parametrize(
    "actual, scores, temperature",
    [
        ("a", [0.0, -1.0], 0.1),
        ("a", [0.0, -5000.0], 0.1),
        ("b", [0.0, -1.0], 1000.0),
        ("a", [-2.0, -2.0], 1.0),
        ("x", [0.0, -1.0], None),
    ],
)
def test_temperature_edge_cases(spark, actual, scores, temperature):
    scored_df = create_literal_table(
        spark, [(actual, ["a", "b"], scores)], SCORED_SCHEMA
    )
    assert fit_temperature(scored_df).first().temperature == temperature


def test_tuned_offsets_are_coordinate_wise_optimal(spark):
    train_docs = stories(1, LABELS, 60, focus=0.15)
    train_docs += [
        (100 + i, "B", tokens) for i, label, tokens in train_docs if label == "b"
    ]
    test_docs = stories(2, [*LABELS, "untrained"], 150, focus=0.15)
    counts = Counts(train_docs)
    scored_docs = [(label, counts.scores(tokens)) for _, label, tokens in test_docs]

    def compute_f1(offsets):
        shifted = [
            (a, {c: s + offsets.get(c, 0) for c, s in scores.items()})
            for a, scores in scored_docs
        ]
        return macro_f1([(actual, winner(scores)) for actual, scores in shifted])

    scorer = scorer_for(train(documents(spark, train_docs)))
    rows = tune_class_offsets(
        scorer.score(documents(spark, test_docs)), scorer.candidates
    ).collect()
    offsets = {row.label: row.score_offset for row in rows}
    assert offsets.keys() == {*LABELS, "B"}
    assert (rows[0].f1_before, rows[0].f1_after) == pytest.approx(
        (compute_f1({}), compute_f1(offsets))
    )
    assert compute_f1(offsets) > compute_f1({})
    neighbours = [
        offsets | {label: value} for label in offsets for value in range(-10, 11)
    ]
    assert (
        offsets in neighbours
        and max(map(compute_f1, neighbours)) <= compute_f1(offsets) + 1e-4
    )


def test_linear_baseline_accuracy_is_comparable_to_naive_bayes(spark, data_root):
    n_correct_linear, n_correct_naive_bayes = (
        query(spark, str(data_root / "sf0.01")).filter("actual = predicted").count()
        for query in (learning.learned_linear_baseline, predict_documented)
    )
    assert n_correct_linear >= 0.9 * n_correct_naive_bayes
