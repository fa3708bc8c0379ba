"""Rank and select classes from a document's array of log scores.

Scores are listed in the byte order of their labels and compared at six decimal places, so
floating-point summation order never breaks a tie. Ties go to the smallest label.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtally.functions.vectors import let

MICROS_PER_UNIT = 1_000_000


def micros(value: Column) -> Column:
    """Round a value to six decimal places and return it as an integer number of millionths."""
    return F.rint(value * MICROS_PER_UNIT).cast("bigint")


def best_lane(scores: Column) -> Column:
    """Return the zero-based index of the highest score (argmax), ignoring nulls."""
    position = F.array_position(
        F.transform(scores, micros), micros(F.array_max(scores))
    )
    return (position - 1).cast("int")


def label_to_index(labels: Column, label: Column) -> Column:
    """Return the zero-based index of a label, or null if it is not in ``labels``."""
    return (F.nullif(F.array_position(labels, label), F.lit(0)) - 1).cast("int")


def replace_score_at(scores: Column, index: Column, score: Column) -> Column:
    """Replace the score at ``index``. A null score excludes that class from selection."""
    return let(
        F.struct(index.alias("lane"), score.alias("score")),
        lambda new: F.transform(
            scores, lambda old, i: F.when(i == new["lane"], new["score"]).otherwise(old)
        ),
    )


def rank_class_indices(scores: Column) -> Column:
    """Return all class indices sorted by descending score."""
    sort_keys = F.transform(
        scores, lambda score, i: F.struct(-micros(score), i.alias("lane"))
    )
    return F.sort_array(sort_keys)["lane"]


def margin(scores: Column) -> Column:
    """Return the difference between the top two scores, or null if there are fewer than two."""
    return let(
        F.sort_array(scores, asc=False),
        lambda ranked: F.get(ranked, 0) - F.get(ranked, 1),
    )


def subtract_max_score(scores: Column) -> Column:
    """Subtract the maximum score so that ``exp`` is numerically stable for any document length."""
    return let(
        F.array_max(scores),
        lambda best: F.transform(scores, lambda score: score - best),
    )


def posteriors(scores: Column) -> Column:
    """Convert log scores to posterior probabilities using softmax."""

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(weights, lambda value: value / divisor)
        )

    return let(
        F.transform(subtract_max_score(scores), lambda score: F.exp(score)), normalize
    )
