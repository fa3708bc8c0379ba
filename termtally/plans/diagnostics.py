"""Error analysis and calibration queries for the ``documented`` model."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import (
    bootstrap,
    diagnostics,
    explanation,
    offsets,
    temperature,
)
from termtally.operators.evaluation import compute_confusion_counts
from termtally.operators.prediction import with_best_class
from termtally.plans.data_folder import DataFolder

MIN_CONFIDENCE_PERCENTS = (0, 60, 80, 90, 95, 99)


def _score_test_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Score the labelled test documents and return the scores and candidate classes."""
    data = DataFolder(spark, data_dir)
    scorer = data.scorer()
    return scorer.score(data.labelled_held_out()), scorer.candidates


def unseen_term_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate of each class's test documents."""
    data = DataFolder(spark, data_dir)
    return explanation.compute_unseen_term_rates(data.held_out(), data.model())


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most confidently misclassified test documents per class."""
    scored, _ = _score_test_set(spark, data_dir)
    return diagnostics.find_worst_errors(scored)


def accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by document length to help set a minimum length for classification."""
    scored, _ = _score_test_set(spark, data_dir)
    return diagnostics.compute_accuracy_by_length(scored)


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class."""
    return diagnostics.compute_class_auc(*_score_test_set(spark, data_dir))


def precision_recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall at six confidence thresholds."""
    scored, candidates = _score_test_set(spark, data_dir)
    return diagnostics.compute_precision_recall_by_threshold(
        scored, candidates, MIN_CONFIDENCE_PERCENTS
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with observed accuracy in ten bins."""
    scored, _ = _score_test_set(spark, data_dir)
    return diagnostics.compute_calibration_bins(scored)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class margin quantiles on incoming documents to help set review thresholds."""
    data = DataFolder(spark, data_dir)
    return diagnostics.approx_margin_quantiles(data.scorer().score(data.incoming()))


def bootstrap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for test accuracy and macro F1."""
    scored, _ = _score_test_set(spark, data_dir)
    return bootstrap.bootstrap_metrics(
        compute_confusion_counts(with_best_class(scored))
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature by which scores are divided to give calibrated probabilities."""
    scored, _ = _score_test_set(spark, data_dir)
    return temperature.fit_temperature(scored)


def tune_class_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per-class score offsets to improve macro F1 on the test set."""
    return offsets.tune_class_offsets(*_score_test_set(spark, data_dir))
