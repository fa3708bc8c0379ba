"""Classification metrics. Undefined values (0/0) are represented as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("precision", "recall", "f1")


def quality(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1. F1 is null whenever ``tp`` is 0."""
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1}


def f1_or_zero(tp: Column, n_predicted: Column, n_actual: Column) -> Column:
    """Compute F1 as ``2tp / (2tp + fp + fn)``, returning 0 when it is undefined."""
    return F.coalesce(F.try_divide(2 * tp, n_predicted + n_actual), F.lit(0.0))


def strict_mean(value: Column) -> Column:
    """Return the aggregate mean, or null if any value is null."""
    return F.when(F.count(value) == F.count("*"), F.avg(value))
