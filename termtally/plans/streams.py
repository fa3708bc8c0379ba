"""Queries that replay stored tables through the streaming jobs and return their final tables.

Each replay delivers its input in several batches, stopping and resuming the job between them.
"""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators.explanation import Vocabulary
from termtally.plans.data_folder import DataFolder
from termtally.streaming import classification, monitoring, training
from termtally.streaming.replay import replay


def stream_train_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training documents and return the saved counts."""
    data = DataFolder(spark, data_dir)
    input_dir = data.output("inbox")
    output_dir = data.output("counts")
    replay(
        {input_dir: data.texts("train_docs")},
        lambda: training.stream_train_counts(spark, input_dir, output_dir),
    )
    return (
        training.load_live_model(spark, output_dir)
        .counts_with_totals()
        .drop("n_tokens", "n_terms")
    )


def stream_model_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training set changes and return the updated model's class totals."""
    data = DataFolder(spark, data_dir)
    input_dir = data.output("inbox")
    output_dir = data.output("upkeep")
    base_docs = data.texts("train_docs")
    replay(
        {input_dir: data.table("train_changes")},
        lambda: training.stream_model_upkeep(spark, base_docs, input_dir, output_dir),
    )
    return training.load_live_model(spark, output_dir).class_stats


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming stories and return the single prediction appended for each."""
    data = DataFolder(spark, data_dir)
    input_dir = data.output("inbox")
    output_dir = data.output("classified")
    scorer = data.scorer()
    replay(
        {input_dir: data.table("incoming_docs")},
        lambda: classification.stream_classify(spark, scorer, input_dir, output_dir),
    )
    return classification.predictions(spark, output_dir).read()


def stream_review_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stories and the editors' labels and return the final confusion matrix."""
    data = DataFolder(spark, data_dir)
    stories_dir = data.output("story-inbox")
    reviews_dir = data.output("review-inbox")
    output_dir = data.output("confusion")
    scorer = data.scorer()
    replay(
        {
            stories_dir: data.table("incoming_docs"),
            reviews_dir: data.table("doc_reviews"),
        },
        lambda: classification.stream_review_confusion(
            spark, scorer, stories_dir, reviews_dir, output_dir
        ),
    )
    return (
        classification.open_confusion_ledger(spark, output_dir)
        .read()
        .withColumnRenamed("n", "n_docs")
    )


def stream_class_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time stories by publication date and the saved text model's predicted class."""
    data = DataFolder(spark, data_dir)
    input_dir = data.output("inbox")
    output_dir = data.output("volumes")
    scorer = data.saved_scorer()
    replay(
        {input_dir: data.table("incoming_docs")},
        lambda: monitoring.stream_class_volumes(spark, scorer, input_dir, output_dir),
    )
    return monitoring.open_class_volume_ledger(spark, output_dir).read()


def stream_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's out-of-vocabulary token rate over sliding seven-day windows."""
    data = DataFolder(spark, data_dir)
    input_dir = data.output("inbox")
    output_dir = data.output("drift")
    vocabulary = Vocabulary.of_documents(data.training())
    replay(
        {input_dir: data.table("incoming_docs")},
        lambda: monitoring.stream_vocabulary_drift(
            spark, vocabulary, input_dir, output_dir
        ),
    )
    return monitoring.read_vocabulary_drift(spark, output_dir)
