"""Queries that train, save and inspect a model."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termtally.jobs import training as jobs
from termtally.operators import counting, model, ranking
from termtally.operators.evaluation import get_distinct_labels
from termtally.operators.model import COMPAT
from termtally.operators.reuse import pin
from termtally.plans.data_folder import DataFolder
from termtally.sources.text_files import model_paths, read_model_lines


def train_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ``compat`` text model on the listed region classes and return its numbered lines."""
    data = DataFolder(spark, data_dir)
    paths = model_paths(data.output("text-model"))
    corpus_path = data.path("corpus_files")
    classes = data.table("class_list")
    jobs.train_text_model(
        spark, corpus_path, *paths.values(), classes, taxonomy="region"
    )
    return read_model_lines(spark, paths)


def train_documented_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ``documented`` model and return its term counts with class totals."""
    data = DataFolder(spark, data_dir)
    saved_model = jobs.train_model(
        spark, data.texts("train_docs"), data.output("model")
    )
    return saved_model.counts_with_totals()


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a ``compat`` run in its last step, resume it and return the class totals."""
    data = DataFolder(spark, data_dir)
    docs = data.texts("train_docs")
    classes = data.table("class_list")
    run_training = partial(
        jobs.train_resumably, spark, docs, data.output("model"), classes, COMPAT
    )
    with suppress(jobs.TrainingStopped):
        run_training(stop_in=jobs.CLASS_TOTALS)
    return run_training().class_stats.select("label", "n_docs", "n_terms", "n_tokens")


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ``compat`` model and return its term counts with class totals."""
    return model.train(
        DataFolder(spark, data_dir).training(), COMPAT
    ).counts_with_totals()


def class_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training documents per class."""
    return counting.count_docs_per_class(
        DataFolder(spark, data_dir).table("train_docs")
    )


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each class's training documents."""
    return counting.count_terms_per_class(DataFolder(spark, data_dir).training())


def class_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training tokens per class, omitting classes with no tokens."""
    return counting.class_totals(class_term_counts(spark, data_dir)).select(
        "label", "n_tokens"
    )


def class_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vocabulary size per class, omitting classes with no terms."""
    return counting.class_totals(class_term_counts(spark, data_dir)).select(
        "label", "n_terms"
    )


def total_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled training documents, the denominator of the class priors."""
    return counting.total_docs(class_doc_counts(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indices to the trained classes, in byte order of their labels."""
    return ranking.index_labels(
        get_distinct_labels(DataFolder(spark, data_dir).table("train_docs"))
    )


def class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's index, document count, token count and exact vocabulary size."""
    stats = counting.aggregate_class_stats(
        counting.count_docs_and_terms(DataFolder(spark, data_dir).training())
    )
    return ranking.index_labels(stats).select(
        "label", "label_index", *stats.columns[1:]
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsmoothed prior probability of each listed class."""
    data = DataFolder(spark, data_dir)
    return model.class_priors(
        pin(counting.count_docs_per_class(data.listed(data.table("train_docs"))))
    )


def collapse_hyphen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate terms at the first hyphen, as ``compat`` scoring does, and report lost counts."""
    docs = COMPAT.training_view(DataFolder(spark, data_dir).training())
    return counting.collapse_hyphen_terms(counting.count_terms_per_class(docs))


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed term likelihoods per class using the ``documented`` formula."""
    return model.compute_term_likelihoods(DataFolder(spark, data_dir).model())


def term_likelihoods_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective term likelihoods that ``compat`` uses to score the listed classes."""
    data = DataFolder(spark, data_dir)
    return model.compute_term_likelihoods(
        model.train(data.listed(data.training()), COMPAT)
    )
