"""Queries that apply changes to the stored training set and to a saved model."""

from pyspark.sql import DataFrame, SparkSession

from termtally.jobs import maintenance as jobs
from termtally.jobs import retraining
from termtally.plans.data_folder import DataFolder
from termtally.sources.models import save_model


def apply_train_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored training set after all inserts, updates, label changes and deletes."""
    data = DataFolder(spark, data_dir)
    training_set_dir = data.output("training-set")
    jobs.store_training_set(spark, data.table("train_docs"), training_set_dir)
    return jobs.apply_train_changes(
        spark, training_set_dir, data.table("train_changes")
    )


def update_model_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model and return its new term counts alongside the previous counts."""
    data = DataFolder(spark, data_dir)
    model_dir = data.output("model")
    old_model = data.model()
    save_model(old_model, model_dir)
    new_model = jobs.update_model(
        spark, model_dir, data.table("train_docs"), data.table("train_changes")
    )
    old_counts = old_model.term_counts.withColumnRenamed("n", "n_before")
    return new_model.term_counts.join(old_counts, ["label", "term"], "left").fillna(
        0, ["n_before"]
    )


def retrain_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the reviewed documents added and compare against the current model.

    The result also indicates whether the retrained model was promoted.
    """
    data = DataFolder(spark, data_dir)
    model_dir = data.output("model")
    save_model(data.model(), model_dir)
    tables = map(data.table, ("train_docs", "incoming_docs", "doc_reviews"))
    return retraining.retrain_from_reviews(
        spark, model_dir, *tables, data.texts("test_docs")
    )
