"""Convert scores to predictions. Each conversion is row-wise and needs no shuffle."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import best_lane, micros, posteriors, rank_class_indices
from termtally.operators.formulas import multinomial
from termtally.operators.joins import get_broadcast_threshold, join_classes
from termtally.operators.model import Model
from termtally.operators.scoring import Scorer

NEGLIGIBLE_POSTERIOR = 1e-12

_scorers: WeakKeyDictionary[Model, dict[int, Scorer]] = WeakKeyDictionary()


def scorer_for(model: Model) -> Scorer:
    """Return a cached scorer for the formula the model was trained for.

    The model is packed on first use, and again only if the broadcast threshold changes.
    """
    cache = _scorers.setdefault(model, {})
    threshold = get_broadcast_threshold(model.class_stats.sparkSession)
    if threshold not in cache:
        cache[threshold] = Scorer(multinomial(model))
    return cache[threshold]


def with_best_class(scored: DataFrame) -> DataFrame:
    """Add the top class as ``predicted`` and its ``score``; both are null without candidates."""
    return (
        scored.withColumn("_best", best_lane(F.col("scores")))
        .withColumns(
            {"predicted": F.get("labels", "_best"), "score": F.get("scores", "_best")}
        )
        .drop("_best")
    )


def classify(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Predict each document's most likely class using a prebuilt scorer."""
    return with_best_class(scorer.score(docs)).drop("n_tokens", "labels", "scores")


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Predict each document's most likely class using a model."""
    return classify(docs, scorer_for(model))


def with_confidence(scored: DataFrame) -> DataFrame:
    """Add ``predicted``, ``score`` and ``confidence``, the top class's posterior probability."""
    normalizer = F.aggregate(
        "scores",
        F.struct(F.col("score").alias("best"), F.lit(0.0).alias("total")),
        lambda acc, score: acc.withField(
            "total", acc["total"] + F.exp(score - acc["best"])
        ),
    )
    return with_best_class(scored).withColumn(
        "confidence", F.try_divide(F.lit(1.0), normalizer["total"])
    )


def route_by_confidence(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``route``: ``filed`` when the confidence reaches the threshold, else ``review``."""
    is_confident = micros(F.col("confidence")) >= micros(F.lit(threshold))
    return with_confidence(scored).withColumn(
        "route", F.when(is_confident, "filed").otherwise("review")
    )


def compute_class_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``log_prior``, ``log_lik`` and their sum ``score`` per document and ``candidate``."""
    scorer = scorer_for(model)
    exploded_scores = F.inline_outer(F.arrays_zip("labels", "scores")).alias(
        "candidate", "score"
    )
    class_scores = scorer.score(docs).select("doc_id", *model.by, exploded_scores)
    priors = scorer.candidates.withColumnsRenamed(
        {"label": "candidate", "bias": "log_prior"}
    )
    log_lik = (F.col("score") - F.col("log_prior")).alias("log_lik")
    keys = [*model.by, "candidate"]
    return join_classes(class_scores, priors, keys).select(
        "doc_id", *keys, "log_prior", log_lik, "score"
    )


def get_top_classes(scored: DataFrame, k: int) -> DataFrame:
    """Return each document's top ``k`` candidates with their rank (``place``) and ``posterior``."""
    top_indices = F.slice(rank_class_indices(F.col("scores")), 1, k)
    ranked = scored.withColumn("posteriors", posteriors(F.col("scores"))).select(
        "doc_id",
        "labels",
        "posteriors",
        F.posexplode(top_indices).alias("position", "lane"),
    )
    posterior = F.get("posteriors", "lane")
    return ranked.select(
        "doc_id",
        (F.col("position") + 1).cast("bigint").alias("place"),
        F.get("labels", "lane").alias("candidate"),
        F.when(posterior < NEGLIGIBLE_POSTERIOR, 0.0)
        .otherwise(posterior)
        .alias("posterior"),
    )
