"""Check training and scoring against worked examples and a brute-force reference."""

import math

import pytest
from pyspark.sql import functions as F

from termtally import COMPAT, DOCUMENTED, Model, classify, predict, train
from termtally.functions.vectors import MAX_LANES
from termtally.operators import counting, formulas
from termtally.operators.explanation import explain_predictions, lookup_term_counts
from termtally.operators.model import class_priors, compute_term_likelihoods
from termtally.operators.prediction import compute_class_scores
from termtally.operators.reuse import create_literal_table
from termtally.operators.scoring import Scorer
from termtally.operators.validation import leave_one_out
from tests.brute_force import Counts, winner
from tests.comparing import assert_rows
from tests.samples import EDGE_CASE_LABELS, TEXTBOOK_DOCS, documents, stories


def expected_predictions(training, test):
    counts = Counts(training)
    for doc_id, label, tokens in test:
        scores = counts.scores(tokens)
        yield doc_id, label, winner(scores), scores.get(winner(scores))


@pytest.mark.parametrize(
    "preset, stats, scores",
    [
        (DOCUMENTED, [("china", 3, 8, 4), ("other", 1, 3, 3)], [-7.336937, -6.879356]),
        (COMPAT, [("china", 3, 5, 4), ("other", 1, 2, 2)], [-7.389053, -4.106767]),
    ],
)
def test_worked_example(spark, preset, stats, scores):
    model = train(documents(spark, TEXTBOOK_DOCS), preset)
    assert_rows(model.class_stats, stats)
    rows = (
        compute_class_scores(documents(spark, TEXTBOOK_DOCS[4:]), model)
        .orderBy("candidate")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(scores, abs=1e-6)
    assert [row.log_prior for row in rows] == pytest.approx(
        [math.log(3 / 4), math.log(1 / 4)]
    )


def test_shared_vocabulary_matches_textbook_scores(spark, any_size):
    scorer = Scorer(
        formulas.build_shared_vocabulary_weights(train(documents(spark, TEXTBOOK_DOCS)))
    )
    doc = documents(spark, [(5, None, f"{TEXTBOOK_DOCS[4][2]} unheard-of")])
    assert scorer.score(doc).first().scores == pytest.approx(
        [-8.107690, -8.906681], abs=1e-6
    )


def test_bernoulli_matches_textbook_scores(spark):
    docs = documents(spark, TEXTBOOK_DOCS)
    scorer = Scorer(formulas.bernoulli(docs, min_docs=1))
    p_china = 3 / 4 * 4 / 5 * (1 / 5) ** 2 * (1 - 2 / 5) ** 3
    p_other = 1 / 4 * (2 / 3) ** 3 * (1 - 1 / 3) ** 3
    scores = scorer.score(docs.filter("doc_id = 5")).first().scores
    assert scores == pytest.approx([math.log(p_china), math.log(p_other)])


def test_hyphen_collisions_keep_last_count(spark):
    counts = {"10": 3, "10-year": 2, "10-yr": 1, "co-op": 1, "z": 1, "-4": 7}
    rows = [("A", term, n) for term, n in counts.items()]
    terms = create_literal_table(spark, rows, "label string, term string, n bigint")
    collapsed = [
        ("A", "10", "10-yr", 1, 3, 5),
        ("A", "co", "co-op", 1, 1, 0),
        ("A", "z", "z", 1, 1, 0),
        ("A", "", "-4", 7, 1, 0),
    ]
    assert_rows(counting.collapse_hyphen_terms(terms), collapsed)
    expected_counts = [(label, term, n) for label, term, _, n, *_ in collapsed]
    assert_rows(Model.from_tally(terms, COMPAT).scoring_counts(), expected_counts)


def test_probabilities_sum_to_one(spark):
    model = train(documents(spark, stories(1, EDGE_CASE_LABELS, 60)))
    assert class_priors(model.class_stats).agg(F.sum("prior")).first()[
        0
    ] == pytest.approx(1)
    sums = compute_term_likelihoods(model).groupBy("label").sum("likelihood").collect()
    assert sums and all(total == pytest.approx(1) for _, total in sums)


def test_ties_and_empty_documents(spark):
    training = [(1, "b", "x y"), (2, "B", "x y"), (3, "c", "z"), (4, "c", "z z z z z")]
    empty_docs = [(i, "silent", "") for i in range(5, 9)]
    model = train(documents(spark, training + empty_docs))
    predictions = predict(documents(spark, [(1, None, "x y"), (2, None, "")]), model)
    assert_rows(predictions.select("doc_id", "predicted"), [(1, "B"), (2, "c")])


def test_no_candidates_gives_null_predictions(spark, any_size):
    model = train(documents(spark, [(1, "a", ""), (2, "b", ""), (3, None, "x")]))
    assert_rows(
        predict(documents(spark, [(7, "a", "x")]), model), [(7, "a", None, None)]
    )


def test_predictions_match_brute_force(spark, any_size):
    training = stories(1, [*EDGE_CASE_LABELS, None], 120)
    test = [
        *stories(2, [*EDGE_CASE_LABELS, "new"], 50),
        (99, None, ["w1", "unheard"] * 20_000),
    ]
    predictions = predict(
        documents(spark, test).repartition(3), train(documents(spark, training))
    )
    assert_rows(predictions, expected_predictions(training, test))


@pytest.mark.parametrize("formula", [formulas.multinomial, formulas.complement])
def test_classify_deduplicates_documents(spark, any_size, formula):
    scorer = Scorer(formula(train(documents(spark, stories(1, ["a", "b", "c"], 40)))))
    test = stories(2, ["a", "b"], 12)
    duplicated_df = documents(spark, test + test[:4] * 300).repartition(5)
    assert_rows(
        classify(duplicated_df, scorer),
        classify(documents(spark, test), scorer).collect(),
    )


@pytest.mark.parametrize("n_classes", [MAX_LANES, 3 * MAX_LANES + 1])
def test_many_classes(spark, n_classes):
    training = [(i, f"c{i}", [f"t{i}", f"t{i // 3}", "all"]) for i in range(n_classes)]
    predictions = predict(documents(spark, training), train(documents(spark, training)))
    assert_rows(predictions, expected_predictions(training, training))


def test_grouped_models_are_independent(spark, any_size):
    groups = {"x": stories(1, ["a", "b", "c"], 30), "y": stories(2, ["b", "d"], 30)}
    x, y = (
        documents(spark, rows).withColumn("set", F.lit(name))
        for name, rows in groups.items()
    )
    model = train(x.union(y), by=["set"])
    test = stories(3, ["a", "d"], 15)
    expected = [
        (name, *row)
        for name in groups
        for row in expected_predictions(groups[name], test)
    ]
    columns = ["set", "doc_id", "actual", "predicted", "score"]

    assert_rows(predict(documents(spark, test), model).select(columns), expected)
    only_y = documents(spark, test).withColumn("set", F.lit("y"))
    assert_rows(
        predict(only_y, model).select(columns),
        [row for row in expected if row[0] == "y"],
    )


def test_leave_one_out_matches_retraining_without_each_document(spark, any_size):
    docs = stories(1, ["a", "b", "c"], 40)
    docs += [
        (50, "lone", ["u"]),
        (51, "pair", ["v", "v"]),
        (52, "pair", []),
        (53, *docs[0][1:]),
    ]
    expected = [
        row
        for doc in docs
        for row in expected_predictions([d for d in docs if d != doc], [doc])
    ]
    assert_rows(leave_one_out(documents(spark, docs)), expected)


def test_leave_one_out_on_single_document_predicts_null(spark):
    assert_rows(
        leave_one_out(documents(spark, [(1, "a", "x")])), [(1, "a", None, None)]
    )


def test_lookups_and_explanations(spark, any_size):
    model = train(documents(spark, TEXTBOOK_DOCS))
    doc = documents(spark, TEXTBOOK_DOCS[4:])
    expected_counts = [(5, "china", 5, 3, 15), (5, "other", 5, 5, 5)]
    assert_rows(lookup_term_counts(doc.union(doc), model), expected_counts)
    assert_rows(
        explain_predictions(doc, model),
        [
            (5, i, "other", "china", term, math.log(4))
            for i, term in [(1, "japan"), (2, "tokyo")]
        ],
    )
