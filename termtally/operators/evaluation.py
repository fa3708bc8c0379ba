"""Confusion matrices and the classification metrics and reports derived from them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.metrics import METRICS, quality, strict_mean
from termtally.operators.counting import filter_labelled
from termtally.operators.joins import join_summary, cross_join_classes
from termtally.operators.reuse import is_literal, create_literal_table, pin, summarize


def is_correct() -> Column:
    """Return whether ``predicted`` equals ``actual``. A null prediction counts as incorrect."""
    return F.coalesce(F.col("predicted") == F.col("actual"), F.lit(False))


def get_distinct_labels(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null labels across the given DataFrames."""
    labels = reduce(DataFrame.union, [df.select("label") for df in dfs])
    return filter_labelled(labels).distinct()


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count documents (``n``) for each observed pair of ``actual`` and ``predicted`` class.

    Documents with a null ``actual`` class are excluded.
    """
    labelled = predictions.filter(F.col("actual").isNotNull())
    return labelled.groupBy(*by, "actual", "predicted").agg(F.count("*").alias("n"))


def build_confusion_matrix(
    counts: DataFrame, classes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Expand the confusion counts to every ordered pair of classes, filling missing ones with 0."""
    classes = pin(classes.select(*by, "label"))
    class_pairs = cross_join_classes(
        classes.withColumnRenamed("label", "actual"), classes, "predicted", by
    )
    return class_pairs.join(counts, [*by, "actual", "predicted"], "left").fillna(
        0, ["n"]
    )


def compute_class_outcomes(
    counts: DataFrame, classes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` for every class in ``classes`` or ``counts``."""

    def build_outcome(label_col: str, tp: Column, fp: Column, fn: Column) -> Column:
        return F.struct(
            F.col(label_col).alias("label"),
            tp.alias("tp"),
            fp.alias("fp"),
            fn.alias("fn"),
        )

    zero = F.lit(0).cast("bigint")
    n_correct = F.when(is_correct(), F.col("n")).otherwise(zero)
    n_errors = F.col("n") - n_correct
    outcomes = F.array(
        build_outcome("actual", n_correct, zero, n_errors),
        build_outcome("predicted", zero, n_errors, zero),
    )
    zero_rows = classes.select(
        *by, F.inline(F.array(build_outcome("label", zero, zero, zero)))
    )
    rows = filter_labelled(
        counts.select(*by, F.inline(outcomes)).unionByName(zero_rows)
    )
    if is_literal(counts) and is_literal(classes):
        rows = rows.coalesce(1)
    return rows.groupBy(*by, "label").agg(
        *[F.sum(name).alias(name) for name in ("tp", "fp", "fn")]
    )


def compute_class_metrics(
    outcomes: DataFrame, undefined: float | None = None
) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1``, with ``undefined`` in place of 0/0."""
    metric_cols = quality(F.col("tp"), F.col("fp"), F.col("fn"))
    return outcomes.withColumns(
        {
            name: F.coalesce(value, F.lit(undefined))
            for name, value in metric_cols.items()
        }
    )


def compute_macro_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Macro-average each metric. Macro F1 is the unweighted mean of F1, not the F1 of the means."""
    return summarize(
        metrics, by, **{f"macro_{name}": strict_mean(F.col(name)) for name in METRICS}
    )


def with_macro_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the macro averages to every row of the per-class metrics."""
    metrics = pin(metrics)
    return join_summary(metrics, compute_macro_metrics(metrics, by), by)


def summary_metrics(metrics: DataFrame) -> DataFrame:
    """Return one row per ``averaging``: ``macro``, ``macro_zero``, ``weighted`` and ``micro``.

    A null per-class metric makes ``macro`` null; ``macro_zero`` and ``weighted`` treat it as 0.
    """
    support = F.col("tp") + F.col("fn")
    averages = {
        "macro": {name: strict_mean(F.col(name)) for name in METRICS},
        "macro_zero": {name: F.avg(F.zeroifnull(name)) for name in METRICS},
        "weighted": {
            name: F.try_divide(F.sum(F.zeroifnull(name) * support), F.sum(support))
            for name in METRICS
        },
        "micro": quality(F.sum("tp"), F.sum("fp"), F.sum("fn")),
    }
    rows = [
        F.struct(
            F.lit(method).alias("averaging"),
            *[values[name].alias(name) for name in METRICS],
        )
        for method, values in averages.items()
    ]
    return metrics.agg(F.array(rows).alias("rows")).select(F.inline("rows"))


def build_confusion_report(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot the counts for ``labels`` to a row per actual and a column per predicted class."""
    placeholder_rows = create_literal_table(
        counts.sparkSession, [(label,) for label in labels], "actual string"
    )
    selected = counts.filter(F.col("actual").isin(*labels))
    predicted = F.col("predicted")
    pivot_cols = [
        F.sum(F.when(predicted == label, F.col("n")).otherwise(0)) for label in labels
    ]
    report = (
        selected.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("actual")
        .agg(*pivot_cols)
    )
    return _format_report(report, labels, labels)


def build_metrics_report(metrics: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot to a row per ``metric``, a column per given label, and their ``macro`` average."""
    selected = metrics.filter(F.col("label").isin(*labels))
    value = F.col("value")
    pivot_cols = [F.max(F.when(F.col("label") == label, value)) for label in labels]
    macro = F.when(F.count(value) == len(labels), F.avg(value))
    unpivoted = selected.unpivot("label", list(METRICS), "metric", "value")
    return _format_report(
        unpivoted.groupBy("metric").agg(*pivot_cols, macro), METRICS, [*labels, "macro"]
    )


def _format_report(
    report: DataFrame, row_names: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Sort a small report, renaming its columns last because labels can be arbitrary text."""
    index_col = report.columns[0]
    position = F.array_position(F.lit(list(row_names)), F.col(index_col))
    return report.orderBy(position).toDF(index_col, *column_names)
