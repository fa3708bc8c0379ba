"""Retrain on editor-labelled stories and promote the result only if it beats the active model.

The active model is the latest version in its folder. A retrained candidate is saved under
``trials`` with its comparison and promotion decision. Promotion publishes a version that points to
the candidate's tables, so the switch is atomic for readers and all earlier versions are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counting
from termtally.operators.corpus import (
    get_latest_reviews,
    select_classes,
    with_tokens,
    exclude_overlapping_docs,
    deduplicate_docs,
)
from termtally.operators.evaluation import is_correct
from termtally.operators.formulas import multinomial, side_by_side
from termtally.operators.joins import join_by_document
from termtally.operators.model import Model
from termtally.operators.prediction import classify
from termtally.operators.reuse import materialize, observed
from termtally.operators.scoring import Scorer
from termtally.sources import storage
from termtally.sources.corpus import (
    Source,
    read_documents,
    read_unlabelled,
    require_table,
)
from termtally.sources.models import (
    DOC_COUNTS,
    REVIEWED,
    SavedModel,
    adopt_model,
    load_model,
    save_model,
)
from termtally.sources.outputs import VersionedOutput
from termtally.sources.tables import write_table

AGES = ("old", "new")


def retrain_from_reviews(
    spark: SparkSession,
    model_folder: str,
    trained_on: Source,
    stories: Source,
    reviews: Source,
    test_source: Source,
) -> DataFrame:
    """Retrain a saved model with reviewed stories and promote it only if accuracy improves.

    Each story is counted once, using its latest review, if that label is a class of the model.
    Both models classify the test documents of those classes whose ids are not in ``trained_on``,
    and the new one is promoted if it makes more correct predictions. Counts from reviews are saved
    with the model and replaced on each run, which avoids double counting and drops withdrawn labels.

    Returns one row per class: ``n_added``, ``n_test``, ``old_correct``, ``new_correct``, whether
    the new model was ``promoted``, and ``n_docs`` in the model that is active after the run.
    """
    saved_model = SavedModel(spark, model_folder)
    old_model = saved_model.load()
    old_model.require_plain("a retraining")
    labels = select_classes(
        get_latest_reviews(require_table(spark, reviews)), old_model.class_stats
    )
    reviewed_docs = join_by_document(
        deduplicate_docs(read_unlabelled(spark, stories)), labels
    )
    review_counts = materialize(
        counting.count_docs_and_terms(
            old_model.preset.training_view(with_tokens(reviewed_docs))
        )
    )
    count_deltas = [review_counts]
    if previous_counts := saved_model.table(REVIEWED):
        count_deltas.append(previous_counts.withColumn("n", -F.col("n")))
    new_model = Model.from_tally(
        materialize(counting.add_tallies(old_model.to_tally(), *count_deltas)),
        old_model.preset,
    )

    test_docs = read_documents(spark, test_source, old_model.class_stats).select(
        "doc_id", "label", "content"
    )
    test_docs = exclude_overlapping_docs(test_docs, read_documents(spark, trained_on))
    with VersionedOutput(spark, f"{model_folder}/trials").publish(
        overwrite=True
    ) as trial:
        save_model(
            new_model,
            f"{trial}/model",
            extra_tables=saved_model.extra_tables() | {REVIEWED: review_counts},
        )
        comparison = _compare_models(
            old_model,
            load_model(spark, f"{trial}/model"),
            review_counts,
            with_tokens(test_docs),
        )
        saved_comparison, totals = observed(
            comparison,
            lambda df: write_table(df, f"{trial}/comparison"),
            **{name: F.zeroifnull(F.sum(name)) for name in comparison.columns[1:]},
        )
        promoted = totals["new_correct"] > totals["old_correct"]
        decision = {
            "compared_with": saved_model.version,
            "promoted": promoted,
            **totals,
        }
        storage.write_json(spark, f"{trial}/decision.json", decision)
    if promoted:
        adopt_model(spark, model_folder, f"{trial}/model")
    active_doc_counts = SavedModel(spark, model_folder).table(DOC_COUNTS)
    return saved_comparison.withColumn("promoted", F.lit(promoted)).join(
        active_doc_counts, "label"
    )


def _compare_models(
    old_model: Model, new_model: Model, review_counts: DataFrame, test_docs: DataFrame
) -> DataFrame:
    """Score both models in one pass and count added, test and correctly classified docs per class."""
    weights = [
        multinomial(model).tagged(age=age)
        for age, model in zip(AGES, (old_model, new_model))
    ]
    correct_predictions = classify(test_docs, Scorer(side_by_side(weights))).filter(
        is_correct()
    )
    count_tables = [
        review_counts.filter("term IS NULL").selectExpr("label", "n AS n_added"),
        counting.count_docs_per_class(test_docs).withColumnRenamed("n_docs", "n_test"),
        correct_predictions.groupBy(F.col("actual").alias("label")).agg(
            *[F.count_if(F.col("age") == age).alias(f"{age}_correct") for age in AGES]
        ),
    ]
    combined = old_model.class_stats.select("label")
    for table in count_tables:
        combined = combined.unionByName(table, allowMissingColumns=True)
    return combined.groupBy("label").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )
