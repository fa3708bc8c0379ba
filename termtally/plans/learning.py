"""Queries for semi-supervised learning, clustering and alternatives to the term-count model."""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import discovery, mixture, sketches
from termtally.operators.joins import join_by_document
from termtally.operators.linear_baseline import LinearBaseline
from termtally.operators.prediction import predict
from termtally.operators.self_training import self_train
from termtally.plans.data_folder import DataFolder
from termtally.sources.models import load_model, save_model
from termtally.sources.outputs import VersionedOutput
from termtally.sources.tables import write_table


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train on the incoming documents and save the resulting model.

    Return each document's final prediction, along with its pseudo-label (if any) and the
    round in which it was assigned.
    """
    data = DataFolder(spark, data_dir)
    incoming_docs = data.distinct_incoming()
    model, pseudo_labels = self_train(data.model(), incoming_docs)
    save_model(model, data.output("model"))
    predictions = join_by_document(predict(incoming_docs, model), pseudo_labels, "left")
    return predictions.select(*pseudo_labels.columns, "predicted")


def em_with_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents using semi-supervised EM on the labelled and incoming sets."""
    data = DataFolder(spark, data_dir)
    labelled_docs = data.listed(data.training())
    incoming_docs = data.distinct_incoming()
    counts, predictions = mixture.fit_semi_supervised_em(labelled_docs, incoming_docs)
    with VersionedOutput(spark, data.output("weighted-model")).publish() as version_dir:
        write_table(counts, f"{version_dir}/counts")
    return predictions


def discover_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incoming documents without labels and report each cluster's descriptive terms."""
    return discovery.discover_classes(DataFolder(spark, data_dir).distinct_incoming())


def predict_hashed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents with a saved model that uses feature hashing to bound its size."""
    data = DataFolder(spark, data_dir)
    model_dir = data.output("hashed-model")
    save_model(sketches.train_hashed(data.training()), model_dir)
    return predict(data.held_out(), load_model(spark, model_dir)).drop("score")


def learned_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents with a logistic regression baseline trained on the same tokens."""
    data = DataFolder(spark, data_dir)
    baseline = LinearBaseline.fit(data.training())
    baseline.save(data.output("linear-model"))
    return baseline.predict(data.held_out())
