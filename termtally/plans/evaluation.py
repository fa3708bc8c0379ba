"""Queries that evaluate a model on labelled documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.metrics import METRICS, strict_mean
from termtally.jobs import evaluation as jobs
from termtally.operators import evaluation
from termtally.operators.corpus import select_classes, with_tokens
from termtally.operators.joins import join_summary
from termtally.operators.model import COMPAT, DOCUMENTED, Preset, train
from termtally.operators.prediction import predict
from termtally.operators.reuse import pin
from termtally.operators.splitting import stratified_split
from termtally.operators.validation import run_holdout_validation
from termtally.plans.data_folder import DataFolder
from termtally.sources.corpus import build_label_table

REPORT_CLASSES = ("ASKEV", "BRUVIA", "DOLMETH")
BINARY_TARGETS = ("quality", "toxic")


def _evaluate_test_set(
    data: DataFolder, preset: Preset = DOCUMENTED
) -> tuple[DataFrame, DataFrame]:
    """Return confusion counts for the labelled test set and the model's class statistics."""
    model = train(data.training(), preset)
    return (
        evaluation.compute_confusion_counts(predict(data.labelled_held_out(), model)),
        model.class_stats,
    )


def _evaluate_class_subset(data: DataFolder, labels: Sequence[str]) -> DataFrame:
    """Train and test on the given classes only, and return the confusion counts."""
    model = train(select_classes(data.training(), labels))
    return evaluation.compute_confusion_counts(
        predict(select_classes(data.held_out(), labels), model)
    )


def _lower_case_columns(report: DataFrame) -> DataFrame:
    return report.toDF(*(name.lower() for name in report.columns))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current text model from its files and compute per-class and macro metrics."""
    data = DataFolder(spark, data_dir)
    test_docs = data.texts("test_docs")
    output_dir = data.output("report")
    report = jobs.evaluate_saved_model(
        spark, data.saved_model_files(), test_docs, output_dir
    )
    return join_summary(report.metrics, report.macro)


def evaluate_documented_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ``documented`` model and read per-class outcomes and metrics from its report."""
    data = DataFolder(spark, data_dir)
    train_docs = data.texts("train_docs")
    test_docs = data.texts("test_docs")
    return jobs.train_and_evaluate(
        spark, train_docs, test_docs, data.output("report")
    ).metrics


def corpus_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and macro metrics for each taxonomy, end to end from the raw corpus."""
    data = DataFolder(spark, data_dir)
    files = data.table("corpus_files")
    classes = data.table("class_list")
    report = jobs.corpus_to_metrics(spark, files, classes, data.output("run"))
    return join_summary(report.metrics, report.macro, ["taxonomy"]).drop(
        "tp", "fp", "fn"
    )


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class outcomes, metrics and their macro averages with the ``compat`` formula."""
    outcomes = evaluation.compute_class_outcomes(
        *_evaluate_test_set(DataFolder(spark, data_dir), COMPAT)
    )
    return evaluation.with_macro_metrics(evaluation.compute_class_metrics(outcomes))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test documents for every (actual, predicted) class pair, including zero counts."""
    counts, class_stats = _evaluate_test_set(DataFolder(spark, data_dir))
    counts = pin(counts)
    classes = evaluation.get_distinct_labels(
        class_stats, counts.withColumnRenamed("actual", "label")
    )
    return evaluation.build_confusion_matrix(counts, classes)


def class_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives per training or test class."""
    return evaluation.compute_class_outcomes(
        *_evaluate_test_set(DataFolder(spark, data_dir))
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, treating undefined values as 0."""
    metrics = evaluation.compute_class_metrics(
        class_outcomes(spark, data_dir), undefined=0.0
    )
    return metrics.drop("tp", "fp", "fn")


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged precision, recall and F1 over all training and test classes.

    An average is null if the metric is undefined for any class. Columns ending in ``_zero``
    treat undefined values as 0 instead.
    """
    strict_means = [strict_mean(F.col(name)).alias(f"macro_{name}") for name in METRICS]
    zero_filled_means = [
        F.avg(F.zeroifnull(name)).alias(f"macro_{name}_zero") for name in METRICS
    ]
    metrics = evaluation.compute_class_metrics(class_outcomes(spark, data_dir))
    return metrics.agg(
        F.count("*").alias("n_classes"), *strict_means, *zero_filled_means
    )


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro, weighted and micro averages of the test metrics."""
    return evaluation.summary_metrics(
        evaluation.compute_class_metrics(class_outcomes(spark, data_dir))
    )


def confusion_report(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = REPORT_CLASSES
) -> DataFrame:
    """Build the confusion matrix for ``labels``, with one column per predicted class."""
    counts = _evaluate_class_subset(DataFolder(spark, data_dir), labels)
    return _lower_case_columns(evaluation.build_confusion_report(counts, labels))


def metrics_report(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = REPORT_CLASSES
) -> DataFrame:
    """Report precision, recall and F1, with columns for each given class and the macro average."""
    counts = _evaluate_class_subset(DataFolder(spark, data_dir), labels)
    outcomes = evaluation.compute_class_outcomes(
        counts, build_label_table(spark, labels)
    )
    report = evaluation.build_metrics_report(
        evaluation.compute_class_metrics(outcomes), labels
    )
    return _lower_case_columns(report)


def evaluate_joined_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for two binary classifiers, joining labels from a separate table."""
    data = DataFolder(spark, data_dir)
    targets = data.table("labels").unpivot(
        "doc_id", list(BINARY_TARGETS), "target", "label"
    )
    docs = data.texts("documents").select("doc_id", "text").join(targets, "doc_id")
    split = stratified_split(
        docs.withColumn("label", F.col("label").cast("string")), by=["target"]
    )
    predictions = run_holdout_validation(
        with_tokens(split, "text", "whitespace"), by=["target"]
    )
    counts = evaluation.compute_confusion_counts(predictions, ["target"])
    return counts.dropna().withColumnRenamed("n", "n_docs")
