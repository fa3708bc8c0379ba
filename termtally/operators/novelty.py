"""Novelty detection using conformal p-values (Vovk et al., 2005).

A document from a known class scores much higher for that class than for the average class, while
one from an unknown class has no such margin. Calibrating the margin on held-out documents from
known classes bounds the false positive rate without assumptions about the score distribution.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.scores import micros
from termtally.functions.vectors import vector_total
from termtally.operators.corpus import select_classes
from termtally.operators.formulas import multinomial
from termtally.operators.joins import join_classes, join_skewed
from termtally.operators.model import Model
from termtally.operators.reuse import materialize, observed
from termtally.operators.scoring import Scorer

DEFAULT_FALSE_ALARMS = 0.05
# A fit score is a difference of logs of 64-bit counts, so it spans only a few thousand bands.
MICROS_PER_BAND = 10_000


def _compute_fit_scores(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each document's ``fit`` score and its ``level``, the score in millionths."""
    mean_score = F.try_divide(vector_total(F.col("scores")), F.size("scores"))
    fit = F.try_divide(F.array_max("scores") - mean_score, "n_tokens")
    fit_scores = scorer.score(docs.select("doc_id", "tokens")).select(
        "doc_id", fit.alias("fit")
    )
    return fit_scores.withColumn("level", micros(F.col("fit")))


def _count_at_or_below(
    query_scores: DataFrame, calibration_scores: DataFrame
) -> DataFrame:
    """Count the calibration rows at or below each ``level`` in either input, as ``n_below``.

    Cumulative sums are computed within bands of levels and then across bands, to avoid sorting
    all documents in a single task.
    """
    combined = calibration_scores.select("level", F.lit(1).alias("n")).union(
        query_scores.select("level", F.lit(0))
    )
    band = F.floor(F.col("level") / MICROS_PER_BAND).alias("band")
    level_counts = materialize(
        combined.dropna().groupBy(band, "level").agg(F.sum("n").alias("n"))
    )
    band_counts = level_counts.groupBy("band").agg(F.sum("n").alias("n"))
    band_offset = F.sum("n").over(Window.orderBy("band")) - F.col("n")
    running_count = F.sum("n").over(Window.partitionBy("band").orderBy("level"))
    with_offsets = join_classes(
        level_counts, band_counts.select("band", band_offset.alias("earlier")), ["band"]
    )
    return with_offsets.select(
        "level", (F.col("earlier") + running_count).alias("n_below")
    )


def detect_novelty(
    docs: DataFrame,
    model: Model,
    calibration_docs: DataFrame,
    false_alarms: float = DEFAULT_FALSE_ALARMS,
) -> DataFrame:
    """Return the ``fit`` score, ``p_value`` and ``novel`` flag for each ``doc_id``.

    The fit is the best class's log likelihood per token minus the mean over all classes. The
    p-value is the fraction of the held-out ``calibration_docs``, plus the document itself, with an
    equal or lower fit at six decimal places. Calibration documents are excluded if they have no
    tokens or belong to a class the model cannot predict.

    A document is novel if its p-value is at most ``false_alarms``. If it has no tokens or the
    model has no classes, its fit and p-value are null and it is not flagged as novel.
    """
    model.require_single("a search for novel documents")
    weights = multinomial(model)
    scorer = Scorer(
        replace(weights, classes=weights.classes.withColumn("bias", F.lit(0.0)))
    )
    valid_scores = _compute_fit_scores(
        select_classes(calibration_docs, scorer.candidates), scorer
    ).dropna()
    calibration_scores, metrics = observed(
        valid_scores, materialize, n_rows=F.count("*")
    )
    query_scores = materialize(_compute_fit_scores(docs, scorer))
    ranked = join_skewed(
        query_scores,
        _count_at_or_below(query_scores, calibration_scores),
        ["level"],
        by=F.col("doc_id"),
    )
    p_value = (1 + F.col("n_below")) / (1 + metrics["n_rows"])
    is_novel = F.coalesce(p_value <= false_alarms, F.lit(False))
    return ranked.select(
        "doc_id", "fit", p_value.alias("p_value"), is_novel.alias("novel")
    )
