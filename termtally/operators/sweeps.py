"""Hyperparameter sweeps that aggregate the training set once and score the test set once."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators import counting
from termtally.operators.evaluation import is_correct
from termtally.operators.formulas import Weights, multinomial, side_by_side
from termtally.operators.joins import explode_settings, with_totals
from termtally.operators.model import Model, Preset, train_variants
from termtally.operators.prediction import classify
from termtally.operators.reuse import pin
from termtally.operators.scoring import Scorer, SharedSumsScorer
from termtally.operators.splitting import nested_shares

VARIANT_FLAGS = ("drop_first", "cut_hyphens", "add_docs")


def _predict_variants(
    test: DataFrame,
    variants: Weights,
    scorer_factory: Callable[[Weights], Scorer] = Scorer,
) -> DataFrame:
    return classify(test, scorer_factory(variants.needed_for(test)))


def _build_param_grid(test: DataFrame, **values: Sequence) -> DataFrame:
    """Return each parameter combination with ``n_test``, even if its model has no candidates."""
    grid = test.agg(F.count("*").alias("n_test"))
    for param_name, param_values in values.items():
        grid = explode_settings(grid, param_name, param_values)
    return grid


def _evaluate_variants(
    test: DataFrame, variants: Weights, values: Sequence
) -> DataFrame:
    """Compute ``n_test`` and ``n_correct`` for each value of the variants' single grouping key."""
    (param_name,) = variants.by
    test = counting.filter_labelled(test)
    correct_counts = (
        _predict_variants(test, variants)
        .groupBy(param_name)
        .agg(F.count_if(is_correct()).alias("n_correct"))
    )
    return (
        _build_param_grid(test, **{param_name: values})
        .join(correct_counts, param_name, "left")
        .fillna(0, ["n_correct"])
    )


def run_smoothing_sweep(
    model: Model, test: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Evaluate accuracy per smoothing constant. Ties for ``is_best`` go to the smallest alpha."""
    model.require_single("a sweep")
    alphas = [float(alpha) for alpha in alphas]
    models = replace(
        model,
        term_counts=explode_settings(model.term_counts, "alpha", alphas),
        class_stats=explode_settings(model.class_stats, "alpha", alphas),
        by=("alpha",),
    )
    results = pin(_evaluate_variants(test, multinomial(models, F.col("alpha")), alphas))
    best_alpha = F.min_by("alpha", F.struct(-F.col("n_correct"), "alpha"))
    is_best = (F.col("alpha") == F.col("best")).alias("is_best")
    return with_totals(results, best=best_alpha).select(
        "alpha", "n_test", "n_correct", is_best
    )


def pruning_sweep(
    model: Model, test: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Evaluate model size (``n_entries``) and accuracy after pruning counts below ``min_count``."""
    model.require_plain("pruning")
    is_retained = F.col("term").isNull() | (F.col("n") >= F.col("min_count"))
    counts = explode_settings(model.to_tally(), "min_count", min_counts).filter(
        is_retained
    )
    pruned = Model.from_tally(counts, model.preset, ["min_count"])
    sizes = pruned.class_stats.groupBy("min_count").agg(
        F.sum("n_terms").alias("n_entries")
    )
    return (
        _evaluate_variants(test, multinomial(pruned), min_counts)
        .join(sizes, "min_count", "left")
        .select(
            F.col("min_count").cast("bigint"),
            F.zeroifnull("n_entries").alias("n_entries"),
            "n_test",
            "n_correct",
        )
    )


def compute_learning_curve(
    training: DataFrame, test: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Evaluate the accuracy of models trained on stratified samples of increasing size."""
    sample_filters = {percent: F.col("min_percent") <= percent for percent in percents}
    models = train_variants(
        nested_shares(training, percents), "train_percent", sample_filters
    )
    return (
        _evaluate_variants(test, multinomial(models), percents)
        .join(
            counting.total_docs(models.class_stats, models.by), "train_percent", "left"
        )
        .select(
            F.col("train_percent").cast("bigint"),
            F.zeroifnull("total_docs").alias("n_train"),
            "n_test",
            "n_correct",
        )
    )


def compare_presets(training: DataFrame, test: DataFrame) -> DataFrame:
    """Evaluate accuracy for all eight combinations of preset flags.

    ``n_changed`` counts documents whose prediction differs from the documented formula's.
    """
    drop_first_filter = (F.col("position") > 0) | F.col("term").isNull()
    models = train_variants(
        training, "drop_first", {False: F.lit(True), True: drop_first_filter}
    )
    variants = side_by_side(
        [
            multinomial(
                replace(
                    models, preset=Preset(cut_hyphens=cut_hyphens, add_docs=add_docs)
                )
            ).tagged(cut_hyphens=cut_hyphens, add_docs=add_docs)
            for cut_hyphens, add_docs in product([False, True], repeat=2)
        ]
    )
    # Sums can be shared because the denominator does not affect priors or term weights.
    scorer_factory = partial(SharedSumsScorer, name="add_docs", values=(False, True))
    test = counting.filter_labelled(test)
    is_documented = ~F.greatest(*VARIANT_FLAGS)
    baseline = F.max(F.when(is_documented, F.col("predicted"))).over(
        Window.partitionBy("doc_id")
    )
    outcomes = (
        _predict_variants(test, variants, scorer_factory)
        .withColumn("baseline", baseline)
        .groupBy(*VARIANT_FLAGS)
        .agg(
            F.count_if(is_correct()).alias("n_correct"),
            F.count_if(~F.col("predicted").eqNullSafe(F.col("baseline"))).alias(
                "n_changed"
            ),
            F.count("baseline").alias("n_decided"),
        )
    )
    grid = _build_param_grid(test, **dict.fromkeys(VARIANT_FLAGS, (False, True)))
    results = pin(grid.join(outcomes, list(VARIANT_FLAGS), "left"))
    # A variant without candidates has no predictions, so all baseline predictions count as changed.
    return with_totals(results, all_decided=F.max("n_decided")).select(
        *VARIANT_FLAGS,
        "n_test",
        F.zeroifnull("n_correct").alias("n_correct"),
        F.coalesce("n_changed", "all_decided", F.lit(0)).alias("n_changed"),
    )
