"""Model validation on held-out documents.

None of these methods retrains in a loop. Counts are additive, so all the models a method needs
are derived from one aggregation of the corpus and scored in one pass.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.dates import utc_date
from termtally.functions.scores import label_to_index, replace_score_at
from termtally.functions.tokens import term_repeats
from termtally.operators import counting
from termtally.operators.corpus import get_latest_reviews
from termtally.operators.evaluation import (
    compute_class_outcomes,
    compute_confusion_counts,
    is_correct,
)
from termtally.operators.formulas import multinomial, with_term_totals
from termtally.operators.joins import (
    cross_join_classes,
    join_by_document,
    join_classes,
    explode_settings,
)
from termtally.operators.model import (
    DOCUMENTED,
    Model,
    Preset,
    class_priors,
    train,
    train_variants,
)
from termtally.operators.prediction import (
    with_best_class,
    classify,
    predict,
    scorer_for,
)
from termtally.operators.reuse import materialize, pin
from termtally.operators.scoring import Scorer
from termtally.operators.splitting import train_and_test


def run_holdout_validation(
    docs: DataFrame, preset: Preset = DOCUMENTED, by: Sequence[str] = ()
) -> DataFrame:
    """Train on the ``train`` split and return predictions for the ``test`` split."""
    training, test = train_and_test(docs)
    return predict(test, train(training, preset, by))


def cross_validate(docs: DataFrame, n_folds: int) -> DataFrame:
    """Run k-fold cross-validation and return prediction counts per ``fold`` and class."""
    folds = range(n_folds)
    docs = docs.withColumn("fold", F.col("fold").cast("int"))
    training_filters = {fold: F.col("fold") != fold for fold in folds}
    model = train_variants(docs, "fold", training_filters, term_totals=True)
    # Each model only needs its held-out fold's terms, whose counts are below the corpus total.
    # Each token is counted in all models but one, so their sum is (n_folds - 1) times that total.
    totals = F.col("term_totals")
    is_in_fold = totals[F.col("fold")] * (n_folds - 1) < sum(
        totals[fold] for fold in folds
    )
    required_counts = model.term_counts.filter(is_in_fold)
    predictions = predict(docs, Model(required_counts, model.class_stats, by=model.by))

    counts = pin(compute_confusion_counts(predictions, ["fold"]))
    classes = explode_settings(
        counts.select(F.col("actual").alias("label")), "fold", folds
    )
    return compute_class_outcomes(counts, classes, ["fold"]).select(
        F.col("fold").cast("bigint"),
        "label",
        (F.col("tp") + F.col("fn")).alias("n_test"),
        (F.col("tp") + F.col("fp")).alias("n_predicted"),
        F.col("tp").alias("n_correct"),
    )


def _sum_document_stats(weighted_terms: DataFrame, *keys: Column) -> DataFrame:
    """Sum each document's ``length``, ``gain`` and ``n_unique`` (terms unique to it in its class).

    Rows with a null weight contribute all three values unchanged, so partial aggregates can be
    aggregated again after a second weight lookup.
    """
    # Each weight is ln(n + 1), so counts can be recovered from the scorer's table.
    remaining_count = F.greatest(
        F.rint(F.exp("weight")) - 1 - F.col("repeats"), F.lit(0)
    )
    return weighted_terms.groupBy("doc_id", "actual", *keys).agg(
        F.sum("length").alias("length"),
        F.sum(F.when(remaining_count == 0, F.col("n_unique")).otherwise(0)).alias(
            "n_unique"
        ),
        F.sum(F.col("gain") + F.col("length") * F.log(remaining_count + 1)).alias(
            "gain"
        ),
    )


def _compute_own_class_stats(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each document's term statistics against the rest of its class, scanning text once."""
    terms = docs.select(
        "doc_id",
        F.col("label").alias("actual"),
        F.inline_outer(term_repeats(F.col("tokens"))),
    ).selectExpr(
        "*",
        "zeroifnull(repeats) AS length",
        "int(term IS NOT NULL) AS n_unique",
        "0D AS gain",
    )
    hot_lookup, cold_lookup = scorer.split()
    weighted_terms = hot_lookup.weigh(terms, weight="actual")
    if cold_lookup is None:
        return _sum_document_stats(weighted_terms)
    # Aggregate broadcast lookup hits into one row per document. Keep one row per unmatched term.
    unmatched_keys = [
        F.when(F.col("weight") == 0, F.col(key)).alias(key)
        for key in ("term", "repeats")
    ]
    partial_stats = materialize(_sum_document_stats(weighted_terms, *unmatched_keys))
    cold_terms = cold_lookup.weigh(
        partial_stats.filter("term IS NOT NULL"), weight="actual"
    )
    return _sum_document_stats(
        cold_terms.unionByName(
            partial_stats.filter("term IS NULL"), allowMissingColumns=True
        )
    )


def _compute_leave_one_out_scores(
    docs: DataFrame, model: Model, scorer: Scorer
) -> DataFrame:
    """Return ``total_docs`` and each document's leave-one-out ``own_score`` for its class."""
    doc_stats = _compute_own_class_stats(docs, scorer).withColumnRenamed(
        "actual", "label"
    )
    remaining_tokens = F.col("n_tokens") - F.col("length")
    denominator = remaining_tokens + F.col("n_terms") - F.col("n_unique")
    score = (
        F.log((F.col("n_docs") - 1) / (F.col("total_docs") - 1))
        + F.col("gain")
        - F.col("length") * F.log(denominator)
    )
    return join_classes(doc_stats, class_priors(model.class_stats)).select(
        "doc_id", "total_docs", F.when(remaining_tokens > 0, score).alias("own_score")
    )


def leave_one_out(docs: DataFrame) -> DataFrame:
    """Return leave-one-out predictions for labelled documents, using the documented preset.

    Holding out a document changes only its own class's counts and every prior's denominator.
    """
    docs = counting.filter_labelled(docs)
    model = train(docs)
    # A term that occurs once is held out with its document, so its count is never needed.
    recurring_terms = with_term_totals(model.term_counts).filter(F.col("n_all") > 1)
    scorer = scorer_for(replace(model, term_counts=recurring_terms))
    scored = join_by_document(
        scorer.score(docs), _compute_leave_one_out_scores(docs, model, scorer)
    )
    adjusted_scores = F.zip_with(
        "scores",
        F.array_repeat(-F.log1p(-1 / F.col("total_docs")), F.size("labels")),
        lambda score, prior_offset: score + prior_offset,
    )
    scores = replace_score_at(
        adjusted_scores,
        label_to_index(F.col("labels"), F.col("actual")),
        F.col("own_score"),
    )
    predictions = with_best_class(scored.withColumn("scores", scores))
    return predictions.select("doc_id", "actual", "predicted", "score")


def _compute_totals_as_of(
    lookup_rows: DataFrame, increments: DataFrame, keys: list[str]
) -> DataFrame:
    """Return running totals of ``increments`` as of each key and ``day`` in ``lookup_rows``."""
    value_cols = [
        column for column in increments.columns if column not in (*keys, "day")
    ]
    running_window = Window.partitionBy(*keys).orderBy("day")
    return (
        increments.unionByName(
            lookup_rows.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {column: F.sum(column).over(running_window) for column in value_cols}
        )
        .dropna(subset=["wanted", *value_cols])
        .drop("wanted")
    )


def _train_daily_models(docs: DataFrame) -> Model:
    """Train one model per ``day`` on documents with ``known_from`` on or before that day.

    Each model stores only the terms in that day's documents, so the total size stays close to
    that of the corpus's daily counts instead of growing by a full vocabulary per day.
    """
    training = docs.select(F.col("known_from").alias("day"), "label", "tokens")
    counts = materialize(counting.count_docs_and_terms(training, ["day"]))
    term_counts = counting.extract_term_counts(counts)
    first_seen = materialize(
        term_counts.groupBy("label", "term").agg(F.min("day").alias("debut"))
    )

    new_terms = first_seen.groupBy("label", F.col("debut").alias("day")).agg(
        F.count("*").alias("n_terms")
    )
    increments = counting.aggregate_class_stats(counts, ["day"]).drop("n_terms")
    increments = pin(counting.class_stats(increments, new_terms, ["day"]))
    day_classes = cross_join_classes(
        docs.select("day").distinct(), increments.select("label").distinct(), "label"
    )
    stats = pin(_compute_totals_as_of(day_classes, increments, ["label"]))

    day_terms = docs.select("day", F.explode_outer("tokens").alias("term")).distinct()
    required_terms = (
        day_terms.join(first_seen, "term")
        .filter(F.col("debut") <= F.col("day"))
        .drop("debut")
    )
    return Model(
        _compute_totals_as_of(required_terms, term_counts, ["label", "term"]),
        stats,
        by=("day",),
    )


def backtest_daily_retraining(docs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Backtest nightly retraining, scoring each day's reviewed documents using only earlier data.

    A document becomes available for training at the first UTC midnight after both its
    ``received_at`` and its latest review.
    """
    received_on = utc_date(F.col("received_at"))
    known_from = F.date_add(F.greatest(received_on, utc_date(F.col("reviewed_at"))), 1)
    reviewed = materialize(
        join_by_document(
            docs, counting.filter_labelled(get_latest_reviews(reviews))
        ).select(
            "doc_id",
            "label",
            "tokens",
            received_on.alias("day"),
            known_from.alias("known_from"),
        )
    )
    models = _train_daily_models(reviewed)
    outcomes = (
        classify(reviewed.drop("known_from"), Scorer(multinomial(models)))
        .groupBy("day")
        .agg(F.count("*").alias("n_docs"), F.count_if(is_correct()).alias("n_correct"))
    )
    return outcomes.join(
        counting.total_docs(models.class_stats, ["day"]), "day", "left"
    ).select(
        F.col("day").alias("received_on"),
        F.zeroifnull("total_docs").alias("n_train"),
        "n_docs",
        "n_correct",
    )
