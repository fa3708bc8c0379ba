"""Queries that score and classify documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.scores import rank_class_indices
from termtally.jobs import classification as jobs
from termtally.operators import explanation, formulas, joins, prediction
from termtally.operators.corpus import with_tokens
from termtally.operators.model import COMPAT, train
from termtally.operators.pruning import TilePruner
from termtally.operators.scoring import Scorer
from termtally.operators.splitting import stratified_split
from termtally.operators.validation import run_holdout_validation
from termtally.plans.data_folder import DataFolder
from termtally.session import run_concurrently
from termtally.sources.scorers import load_scorer, save_scorer


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the prose documents and predict the language of the held-out 20%."""
    docs = (
        DataFolder(spark, data_dir)
        .texts("documents")
        .withColumnRenamed("lang", "label")
    )
    return run_holdout_validation(
        with_tokens(stratified_split(docs), "text", "whitespace")
    )


def classify_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current text model from its files and classify the incoming documents."""
    data = DataFolder(spark, data_dir)
    incoming_docs = data.deliveries()
    output_dir = data.output("predictions")
    return jobs.classify_documents(
        spark, data.saved_model_files(), incoming_docs, output_dir
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack, save and reload the ``documented`` model, then classify the incoming documents."""
    data = DataFolder(spark, data_dir)
    model_dir = data.output("packed-model")
    save_scorer(data.scorer(), model_dir)
    return prediction.classify(data.incoming(), load_scorer(spark, model_dir))


def predict_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents using the ``documented`` formula."""
    data = DataFolder(spark, data_dir)
    return prediction.predict(data.held_out(), data.model())


def predict_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents into the listed classes using the ``compat`` formula."""
    data = DataFolder(spark, data_dir)
    return prediction.predict(
        data.held_out(), train(data.listed(data.training()), COMPAT)
    )


def predict_shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents with shared-vocabulary smoothing, ignoring unknown tokens."""
    data = DataFolder(spark, data_dir)
    return prediction.classify(
        data.held_out(), Scorer(formulas.build_shared_vocabulary_weights(data.model()))
    )


def predict_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents with Complement Naive Bayes, which suits imbalanced classes."""
    data = DataFolder(spark, data_dir)
    return prediction.classify(
        data.held_out(), Scorer(formulas.complement(data.model()))
    )


def predict_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test documents with Bernoulli Naive Bayes, which suits short texts."""
    data = DataFolder(spark, data_dir)
    return prediction.classify(
        data.held_out(), Scorer(formulas.bernoulli(data.training()))
    )


def candidate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test document's candidate classes in descending order of score."""
    data = DataFolder(spark, data_dir)
    ranked_labels = F.transform(
        rank_class_indices(F.col("scores")), lambda i: F.get("labels", i)
    )
    scored = data.scorer().score(data.held_out())
    return scored.select(
        "doc_id",
        F.size("labels").cast("bigint").alias("n_candidates"),
        ranked_labels.alias("candidates"),
    )


def lookup_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each test document's tokens seen in each class, along with their training frequency."""
    data = DataFolder(spark, data_dir)
    return explanation.lookup_term_counts(data.held_out(), data.model())


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log prior, log likelihood and total log score per test document and class."""
    data = DataFolder(spark, data_dir)
    return prediction.compute_class_scores(data.held_out(), data.model())


def doc_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log likelihood per test document and class using the ``compat`` formula."""
    data = DataFolder(spark, data_dir)
    scores = prediction.compute_class_scores(
        data.held_out(), train(data.training(), COMPAT)
    )
    return scores.select("doc_id", "candidate", "log_lik")


def best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test document's predicted class, score and posterior probability."""
    data = DataFolder(spark, data_dir)
    predictions = prediction.with_confidence(data.scorer().score(data.held_out()))
    return predictions.select("doc_id", "predicted", "score", "confidence")


def best_of_all_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming document's raw corpus directory, pruning tiles by score bounds."""
    data = DataFolder(spark, data_dir)
    model = train(
        data.corpus().withColumn("label", F.concat_ws("/", "taxonomy", "label"))
    )
    return (
        TilePruner(prediction.scorer_for(model))
        .classify(data.incoming())
        .drop("n_tiles")
    )


def top_classes_with_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three classes and their posterior probabilities per incoming document."""
    data = DataFolder(spark, data_dir)
    return prediction.get_top_classes(data.scorer().score(data.incoming()), 3)


def route_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming documents to their predicted class, or to review if confidence is low."""
    data = DataFolder(spark, data_dir)
    return jobs.route_documents(
        spark, data.scorer(), data.deliveries(), data.output("routed")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms favouring each test document's prediction over the runner-up."""
    data = DataFolder(spark, data_dir)
    return explanation.explain_predictions(data.held_out(), data.model())


def classify_by_each_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one class per taxonomy for each incoming document, scanning each input once."""
    data = DataFolder(spark, data_dir)
    models = train(data.listed(data.corpus()), by=["taxonomy"])
    return prediction.predict(data.incoming(), models).dropna(subset=["taxonomy"])


def compare_saved_and_retrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming documents by their predicted classes under the saved and retrained models."""
    data = DataFolder(spark, data_dir)
    docs = data.incoming()

    def predict_as(scorer: Scorer, output_col: str) -> DataFrame:
        return prediction.classify(docs, scorer).select(
            "doc_id", F.col("predicted").alias(output_col)
        )

    old_scorer, new_scorer = run_concurrently(spark, data.saved_scorer, data.scorer)
    prediction_pairs = joins.join_by_document(
        predict_as(old_scorer, "old_class"), predict_as(new_scorer, "new_class")
    )
    return (
        prediction_pairs.dropna()
        .groupBy("old_class", "new_class")
        .agg(F.count("*").alias("n_docs"))
    )


def detect_novel_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incoming documents that fit no trained class, at a false positive rate of about 5%."""
    data = DataFolder(spark, data_dir)
    datasets = data.table("train_docs"), data.texts("test_docs"), data.deliveries()
    return jobs.detect_novel_stories(
        spark, data.model(), *datasets, data.output("novel")
    )
