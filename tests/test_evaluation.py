"""Tests for evaluation metrics and reports, using a confusion matrix with known results."""

import pytest

from termtally import Report
from termtally.operators import evaluation
from termtally.operators.reuse import create_literal_table
from termtally.plans.prediction import identify_language
from termtally.sources.corpus import build_label_table
from tests.comparing import assert_rows

CONFUSION_MATRIX = {"A": (5, 1, 0), "B": (2, 3, 1), "C": (0, 0, 4)}
CONFUSION_COUNTS = [
    (actual, p, n)
    for actual, row in CONFUSION_MATRIX.items()
    for p, n in zip(CONFUSION_MATRIX, row)
]


def build_report(spark, pairs, labels):
    predictions = create_literal_table(spark, pairs, "actual string, predicted string")
    return Report.of(predictions, build_label_table(spark, labels))


@pytest.fixture(scope="module")
def report(spark):
    return build_report(
        spark,
        [(actual, p) for actual, p, n in CONFUSION_COUNTS for _ in range(n)],
        "ABC",
    )


def test_confusion_matrix_and_per_class_metrics(report):
    assert_rows(report.confusion, CONFUSION_COUNTS)
    assert_rows(
        report.metrics,
        [
            ("A", 5, 2, 1, 5 / 7, 5 / 6, 10 / 13),
            ("B", 3, 1, 3, 3 / 4, 1 / 2, 3 / 5),
            ("C", 4, 1, 0, 4 / 5, 1.0, 8 / 9),
        ],
    )


def test_macro_f1_is_mean_of_per_class_f1(report):
    assert tuple(report.macro.first()) == pytest.approx(
        (0.754762, 0.777778, 0.752707), abs=1e-6
    )


def test_reports_have_actual_classes_and_metrics_as_rows(report):
    matrix = evaluation.build_confusion_report(report.confusion, ["B", "A", "no.such"])
    assert matrix.columns == ["actual", "B", "A", "no.such"]
    assert matrix.collect() == [("B", 3, 2, 0), ("A", 1, 5, 0), ("no.such", 0, 0, 0)]
    rows = evaluation.build_metrics_report(report.metrics, list("ABC")).collect()
    assert [row.metric for row in rows] == ["precision", "recall", "f1"]
    assert rows[1][1:] == pytest.approx((5 / 6, 1 / 2, 1, 7 / 9))


def test_undefined_metrics_propagate_null_or_count_as_zero(spark):
    report = build_report(spark, [("A", "A"), ("B", "A")], "AB")
    assert_rows(
        report.metrics,
        [("A", 1, 1, 0, 0.5, 1.0, 2 / 3), ("B", 0, 0, 1, None, 0.0, None)],
    )
    assert_rows(
        evaluation.summary_metrics(report.metrics),
        [
            ("macro", None, 0.5, None),
            ("macro_zero", 0.25, 0.5, 1 / 3),
            ("weighted", 0.25, 0.5, 1 / 3),
            ("micro", 0.5, 0.5, 0.5),
        ],
    )


def test_null_prediction_is_false_negative_and_null_label_is_ignored(spark):
    report = build_report(spark, [("A", "A"), ("A", None), (None, "A")], "A")
    assert_rows(report.metrics, [("A", 1, 0, 1, 1.0, 0.5, 2 / 3)])


def test_language_identification_accuracy_on_holdout_set(spark, data_root):
    predictions = identify_language(spark, str(data_root / "sf0.01")).collect()
    assert (
        len(predictions),
        sum(row.actual == row.predicted for row in predictions),
    ) == (201, 190)
