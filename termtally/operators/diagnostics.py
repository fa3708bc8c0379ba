"""Model quality diagnostics, computed from scored documents with a known ``actual`` class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.scores import MICROS_PER_UNIT, label_to_index, margin, micros
from termtally.functions.vectors import let
from termtally.operators.evaluation import is_correct
from termtally.operators.joins import explode_settings
from termtally.operators.prediction import with_best_class, with_confidence
from termtally.operators.ranking import get_top_k_per_group

MARGINS_PER_BUCKET = 1 << 20


def find_worst_errors(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return each candidate class's ``k`` misclassified documents with the largest score gap."""
    actual_score = F.get("scores", label_to_index(F.col("labels"), F.col("actual")))
    errors = (
        with_best_class(scored)
        .select(
            "actual",
            "doc_id",
            "predicted",
            F.col("score").alias("predicted_score"),
            actual_score.alias("actual_score"),
        )
        .filter(F.col("actual_score").isNotNull() & ~is_correct())
    )
    score_gap = micros(F.col("predicted_score") - F.col("actual_score"))
    top_errors = get_top_k_per_group(
        errors, ["actual"], [score_gap.desc(), F.col("doc_id")], k
    )
    return top_errors.select("actual", "place", *errors.columns[1:])


def compute_accuracy_by_length(scored: DataFrame) -> DataFrame:
    """Compute accuracy per document length bucket; ``min_tokens`` is 0 or a power of two."""
    power_of_two = F.expr("shiftleft(1L, length(bin(n_tokens)) - 1)")
    length_bucket = (
        F.when(F.col("n_tokens") > 0, power_of_two).otherwise(0).alias("min_tokens")
    )
    return (
        with_best_class(scored)
        .groupBy(length_bucket)
        .agg(F.count("*").alias("n_docs"), F.count_if(is_correct()).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_docs"))
    )


def _count_by_margin(scored: DataFrame) -> DataFrame:
    """Count one-vs-rest positives (``pos``) and negatives (``neg``) per class and margin.

    The margin, ``lead``, is the class's score minus the highest score of any other class.
    """
    best_struct = F.struct(
        F.array_max("scores").alias("score"),
        F.zeroifnull(margin(F.col("scores"))).alias("margin"),
    )
    margins = let(
        best_struct,
        lambda best: F.transform(
            "scores",
            lambda score: micros(
                F.when(score == best["score"], best["margin"]).otherwise(
                    score - best["score"]
                )
            ),
        ),
    )
    exploded = scored.select(
        "actual", F.inline(F.arrays_zip("labels", margins)).alias("label", "lead")
    )
    is_positive = F.col("actual") == F.col("label")
    return exploded.groupBy("label", "lead").agg(
        F.count_if(is_positive).alias("pos"), F.count_if(~is_positive).alias("neg")
    )


def _merge_ordered_groups(
    groups: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Roll up ordered groups, adding to ``wins`` each positive's count of lower-group negatives."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.zeroifnull(F.sum("neg").over(window)).cast("double")
    return (
        groups.withColumn("wins", F.col("wins") + F.col("pos") * negatives_below)
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in ("pos", "neg", "wins")])
    )


def compute_class_auc(scored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per class, ranking by margin over the best other class.

    Positive-negative pairs are counted without being materialized: first among tied margins,
    then within margin buckets, then across buckets. Margins are integer millionths, so bucket
    size is bounded for any input.
    """
    ties = _count_by_margin(scored).withColumns(
        {
            "wins": F.col("pos") * (F.col("neg") / 2),
            "bucket": F.floor(F.col("lead") / MARGINS_PER_BUCKET),
        }
    )
    bucket_totals = _merge_ordered_groups(ties, ["label", "bucket"], "lead")
    class_totals = _merge_ordered_groups(bucket_totals, ["label"], "bucket")
    return candidates.join(class_totals, "label", "left").select(
        "label",
        F.zeroifnull("pos").alias("n_pos"),
        F.zeroifnull("neg").alias("n_neg"),
        F.try_divide("wins", F.col("pos").cast("double") * F.col("neg")).alias("auc"),
    )


def compute_precision_recall_by_threshold(
    scored: DataFrame, candidates: DataFrame, min_percents: Sequence[int]
) -> DataFrame:
    """Compute each candidate class's precision and recall at each confidence threshold."""
    percent = F.floor(micros(F.col("confidence")) / (MICROS_PER_UNIT // 100)).alias(
        "percent"
    )
    counts = with_confidence(scored).groupBy("actual", "predicted", percent).count()
    # Each row counts once for its predicted class (side 0) and once for its actual class (side 1).
    class_counts = counts.select(
        "*", F.posexplode(F.array("predicted", "actual")).alias("side", "label")
    ).join(candidates.select("label"), "label", "right")

    def count_docs_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_accepted = (F.col("side") == 0) & (F.col("percent") >= F.col("min_percent"))
    n_accepted = count_docs_where(is_accepted)
    tp = count_docs_where(is_accepted & is_correct())
    return (
        explode_settings(class_counts, "min_percent", min_percents)
        .groupBy("label", F.col("min_percent").cast("bigint").alias("min_percent"))
        .agg(
            n_accepted.alias("n_accepted"),
            tp.alias("tp"),
            F.try_divide(tp, n_accepted).alias("precision"),
            F.try_divide(tp, count_docs_where(F.col("side") == 1)).alias("recall"),
        )
    )


def compute_calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean confidence and observed accuracy in equal-width confidence bins."""
    bin_index = F.floor(micros(F.col("confidence")) * n_bins / MICROS_PER_UNIT)
    return (
        with_confidence(scored.filter(F.size("labels") > 0))
        .groupBy(F.least(bin_index, F.lit(n_bins - 1)).alias("bin"))
        .agg(
            F.count("*").alias("n_docs"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg(is_correct().cast("int")).alias("accuracy"),
        )
    )


def approx_margin_quantiles(
    scored: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Approximate the margin quantiles per predicted class, within 0.01 percent rank error.

    Ground-truth labels are not required. Tasks shuffle one bounded-size sketch per class
    instead of the raw margins.
    """
    margins = F.zeroifnull(margin(F.col("scores")))
    quantiles = F.percentile_approx(
        margins, [percent / 100 for percent in percents], 10_000
    )
    quantile_cols = [
        quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    predictions = with_best_class(scored.filter(F.size("labels") > 0))
    return predictions.groupBy("predicted").agg(
        F.count("*").alias("n_docs"), *quantile_cols
    )
