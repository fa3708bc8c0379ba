"""Bootstrap confidence intervals for accuracy and macro F1.

Both metrics depend on a resample only through its confusion counts, and the counts of M
documents sampled with replacement are multinomial over the cells of the observed matrix. Sampling
the counts directly gives the exact bootstrap at a cost independent of the test set size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.metrics import f1_or_zero
from termtally.operators.evaluation import compute_class_outcomes
from termtally.operators.joins import join_summary, explode_settings
from termtally.operators.reuse import pin
from termtally.operators.splitting import DEFAULT_SEED

RESAMPLES_PER_TASK = 125
OBSERVED_SAMPLE_ID = -1


def _resample_outcomes(counts: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Compute ``tp``, ``n_predicted`` and ``n_actual`` per ``resample`` and test set class."""
    batch_size = RESAMPLES_PER_TASK

    def draw_resamples(key, cells):
        import numpy as np
        import pandas as pd

        (start,) = key
        cells = cells.sort_values(["actual", "predicted"])
        actual_indices, labels = pd.factorize(cells["actual"])
        predicted_indices = labels.get_indexer(cells["predicted"])
        total = cells["n"].sum()
        probs = cells["n"].to_numpy() / total
        indices_by_outcome = {
            "tp": np.where(actual_indices == predicted_indices, actual_indices, -1),
            "n_predicted": predicted_indices,
            "n_actual": actual_indices,
        }
        resample_ids = np.arange(start, min(start + batch_size, n_resamples))
        sums = {name: [] for name in indices_by_outcome}
        for resample_id in resample_ids:
            sampled_counts = np.random.default_rng([seed, resample_id]).multinomial(
                total, probs
            )
            for name, class_indices in indices_by_outcome.items():
                sums[name].append(
                    np.bincount(class_indices + 1, sampled_counts, len(labels) + 1)[1:]
                )
        stacked = {
            name: np.concatenate(values).astype("int64")
            for name, values in sums.items()
        }
        return pd.DataFrame({"resample": resample_ids.repeat(len(labels)), **stacked})

    batches = explode_settings(counts, "start", range(0, n_resamples, batch_size))
    schema = "resample bigint, tp bigint, n_predicted bigint, n_actual bigint"
    return batches.groupBy("start").applyInPandas(draw_resamples, schema)


def bootstrap_metrics(
    counts: DataFrame,
    n_resamples: int = 1000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exact ``estimate`` and percentile interval (``low``, ``high``) of each ``metric``.

    ``counts`` holds the confusion counts of the labelled test documents. Macro F1 averages over
    the classes of the full test set, treating 0/0 as 0.
    """
    counts = pin(counts)
    test_classes = counts.select(F.col("actual").alias("label")).distinct()
    observed = compute_class_outcomes(counts, test_classes).select(
        F.lit(OBSERVED_SAMPLE_ID).alias("resample"),
        "tp",
        (F.col("tp") + F.col("fp")).alias("n_predicted"),
        (F.col("tp") + F.col("fn")).alias("n_actual"),
    )
    f1 = f1_or_zero(F.col("tp"), F.col("n_predicted"), F.col("n_actual"))
    resample_stats = (
        observed.unionByName(_resample_outcomes(counts, n_resamples, seed))
        .groupBy("resample")
        .agg(
            (F.sum("tp") / F.sum("n_actual")).alias("accuracy"),
            F.sum(f1).alias("f1_sum"),
        )
    )
    metrics = (
        join_summary(resample_stats, test_classes.agg(F.count("*").alias("n_classes")))
        .withColumn("macro_f1", F.col("f1_sum") / F.col("n_classes"))
        .unpivot("resample", ["accuracy", "macro_f1"], "metric", "value")
    )
    is_observed = F.col("resample") == OBSERVED_SAMPLE_ID
    resampled_value = F.when(~is_observed, F.col("value"))
    return metrics.groupBy("metric").agg(
        F.max(F.when(is_observed, F.col("value"))).alias("estimate"),
        F.percentile(resampled_value, (1 - level) / 2).alias("low"),
        F.percentile(resampled_value, (1 + level) / 2).alias("high"),
    )
