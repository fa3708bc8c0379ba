"""Queries for vocabulary size, term importance and term overlap between classes."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import sketches, terms
from termtally.operators.model import train
from termtally.plans.data_folder import DataFolder


def select_terms_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 terms most positively associated with each class by chi-square score."""
    return terms.select_terms_chi_square(DataFolder(spark, data_dir).training())


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per class by one-vs-rest log-likelihood ratio."""
    return terms.find_distinctive_terms(DataFolder(spark, data_dir).model())


def class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class term distributions within each taxonomy to find candidates for merging."""
    return terms.compute_class_similarity(
        train(DataFolder(spark, data_dir).corpus(), by=["taxonomy"])
    )


def estimate_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per class and overall, to size a model before training it."""
    return sketches.approx_vocab_sizes(DataFolder(spark, data_dir).training())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms make up at least 0.5% of a class's tokens."""
    return sketches.approx_frequent_terms(DataFolder(spark, data_dir).training())
