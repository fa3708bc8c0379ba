"""Vocabulary coverage statistics and term-level explanations of a model's predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import best_lane, micros, replace_score_at
from termtally.functions.tokens import term_repeats, append_document_marker
from termtally.operators.counting import count_terms_per_class, filter_labelled
from termtally.operators.formulas import Weights
from termtally.operators.joins import join_by_document, join_classes
from termtally.operators.lookup import Lookup
from termtally.operators.model import Model
from termtally.operators.prediction import scorer_for
from termtally.operators.ranking import get_top_k_per_group
from termtally.operators.reuse import materialize
from termtally.operators.scoring import Scorer, sum_per_document


def lookup_term_counts(docs: DataFrame, model: Model) -> DataFrame:
    """Count each document's tokens seen in each class and sum their training counts."""
    model.require_plain("a lookup of counts")
    raw_counts = Weights(
        model.class_stats.selectExpr("label", "0L AS bias", "0L AS slope"),
        model.scoring_counts().selectExpr("label", "term", "n AS weight", "n AS heat"),
    )
    class_results = F.arrays_zip("labels", "hits", "scores")
    return (
        Scorer(raw_counts)
        .score(docs.select("doc_id", "tokens"), count_hits=True)
        .select(
            "doc_id",
            "n_tokens",
            F.inline(class_results).alias("candidate", "n_hits", "count_sum"),
        )
        .select("doc_id", "candidate", "n_tokens", "n_hits", "count_sum")
    )


class Vocabulary:
    """A lookup of training terms, reusable across batches to count out-of-vocabulary tokens."""

    def __init__(self, counts: DataFrame):
        """Build the lookup from a tally or any DataFrame with ``term`` and ``n`` columns."""
        self._lookup = Lookup.of(counts.groupBy("term").agg(F.sum("n").alias("heat")))

    @classmethod
    def of_model(cls, model: Model) -> "Vocabulary":
        """Build a vocabulary from the terms that a model was trained on."""
        model.require_plain("a vocabulary")
        return cls(model.to_tally())

    @classmethod
    def of_documents(cls, docs: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the terms of the labelled documents."""
        term = F.explode(append_document_marker(F.col("tokens"))).alias("term")
        return cls(filter_labelled(docs).select(term, F.lit(1).alias("n")))

    def count_unseen(self, docs: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``n_tokens`` and the out-of-vocabulary count ``n_unseen``.

        Exact duplicates of a document are collapsed into one row.
        """
        totals = sum_per_document(
            docs, self._lookup, {"n_known": "int(term IS NOT NULL)"}
        )
        n_unseen = F.expr("n_tokens - n_known div n_copies")
        return totals.withColumn("n_unseen", n_unseen).drop("n_known", "n_copies")


def compute_unseen_term_rates(docs: DataFrame, model: Model) -> DataFrame:
    """Measure how many of each class's tokens are unseen in that class and in the whole model.

    ``n_blind_docs`` counts non-empty documents whose tokens are all out of vocabulary. They are
    assigned to the class with the lowest unseen-token penalty, which is usually the smallest.
    """
    per_document = Vocabulary.of_model(model).count_unseen(filter_labelled(docs))
    is_all_unseen = (F.col("n_tokens") > 0) & (F.col("n_unseen") == F.col("n_tokens"))
    unseen_in_model = per_document.groupBy("label").agg(
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_unseen").alias("n_unseen_anywhere"),
        F.count_if(is_all_unseen).alias("n_blind_docs"),
    )
    unseen_in_class = (
        count_terms_per_class(docs)
        .join(model.term_counts.hint("merge"), ["label", "term"], "left_anti")
        .groupBy("label")
        .agg(F.sum("n").alias("n_unseen_in_class"))
    )
    return unseen_in_model.join(unseen_in_class, "label", "left").select(
        "label",
        "n_docs",
        "n_tokens",
        F.zeroifnull("n_unseen_in_class").alias("n_unseen_in_class"),
        "n_unseen_anywhere",
        F.try_divide("n_unseen_anywhere", "n_tokens").alias("unseen_rate"),
        "n_blind_docs",
    )


def _get_top_two_classes(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each document's ``predicted`` and ``runner_up`` classes and their slope difference."""
    scores = F.col("scores")
    runner_up_index = best_lane(
        replace_score_at(scores, F.col("best"), F.lit(None).cast("double"))
    )
    scored = scorer.score(docs).withColumn("best", best_lane(scores))
    top_two = materialize(
        scored.select(
            "doc_id",
            F.get("labels", "best").alias("predicted"),
            F.get("labels", runner_up_index).alias("runner_up"),
        )
    )
    slopes = scorer.candidates.select("label", "slope")
    for label_col in ("predicted", "runner_up"):
        top_two = join_classes(
            top_two, slopes.toDF(label_col, f"{label_col}_slope"), [label_col]
        )
    slope_gap = "predicted_slope - runner_up_slope AS slope_gap"
    return top_two.selectExpr("doc_id", "predicted", "runner_up", slope_gap)


def explain_predictions(docs: DataFrame, model: Model, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` terms favouring the predicted class over the runner-up.

    A term's ``weight`` is its frequency in the document times the difference between its log
    likelihoods in the two classes. Terms with a zero or negative contribution are excluded.
    """
    model.require_plain("an explanation")
    docs = docs.select("doc_id", "tokens")
    scorer = scorer_for(model)
    top_two = _get_top_two_classes(docs, scorer)
    terms = join_by_document(docs, top_two).select(
        *top_two.columns, F.inline(term_repeats(F.col("tokens")))
    )
    contributions = (
        scorer.weigh(terms, first="predicted", second="runner_up")
        .withColumn("weight", F.expr("repeats * (first - second + slope_gap)"))
        .withColumn("rounded", micros(F.col("weight")))
        .filter(F.col("rounded") > 0)
    )
    top_terms = get_top_k_per_group(
        contributions, ["doc_id"], [F.desc("rounded"), F.col("term")], k
    )
    return top_terms.select(
        "doc_id", "place", "predicted", "runner_up", "term", "weight"
    )
