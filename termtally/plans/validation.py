"""Queries that compare training strategies and hyperparameters."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import sweeps, validation
from termtally.operators.corpus import with_tokens
from termtally.operators.splitting import assign_folds
from termtally.plans.data_folder import DataFolder
from termtally.sources.tables import repartition_if_small

N_FOLDS = 5
TRAIN_PERCENTS = (5, 10, 25, 50, 100)
ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)
MIN_COUNTS = (1, 2, 5, 10)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class results of stratified five-fold cross-validation on the training set."""
    docs = DataFolder(spark, data_dir).table("train_docs")
    docs_with_folds = repartition_if_small(
        assign_folds(docs, N_FOLDS), "doc_id", scan=docs
    )
    return validation.cross_validate(with_tokens(docs_with_folds), N_FOLDS)


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training document's class with a model trained on all other documents."""
    return validation.leave_one_out(DataFolder(spark, data_dir).training())


def daily_test_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining, counting correct predictions on each day's reviewed stories."""
    data = DataFolder(spark, data_dir)
    stories = data.distinct_incoming("received_at")
    return validation.backtest_daily_retraining(stories, data.table("doc_reviews"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure test accuracy by training set size, to show whether more labelled data helps."""
    data = DataFolder(spark, data_dir)
    return sweeps.compute_learning_curve(
        data.training(), data.held_out(), TRAIN_PERCENTS
    )


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure test accuracy for six smoothing constants and flag the best one."""
    data = DataFolder(spark, data_dir)
    return sweeps.run_smoothing_sweep(data.model(), data.held_out(), ALPHAS)


def pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model size and test accuracy at each threshold for pruning rare terms."""
    data = DataFolder(spark, data_dir)
    return sweeps.pruning_sweep(data.model(), data.held_out(), MIN_COUNTS)


def compare_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each difference between ``compat`` and ``documented`` affects predictions."""
    data = DataFolder(spark, data_dir)
    return sweeps.compare_presets(
        data.listed(data.training()), data.listed(data.held_out())
    )
