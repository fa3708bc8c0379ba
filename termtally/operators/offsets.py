"""Tune per-class score offsets by local search to improve macro F1.

A single pass over the documents evaluates every offset change for every class, because a
prediction flips at a known step size: the score gap between the top class and a competing one.
The best moves of several classes are then evaluated together and the best combination is kept,
so the search needs a few passes instead of one per move. Only a few aggregates per class are
collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.metrics import f1_or_zero
from termtally.functions.scores import MICROS_PER_UNIT, label_to_index, micros
from termtally.functions.vectors import constant_vector, let
from termtally.operators.ranking import count_classes
from termtally.operators.reuse import materialize


@dataclass(frozen=True)
class _OffsetResult:
    """A set of offsets and the resulting metrics. Lists are indexed by class."""

    offsets: list[int]
    tp: list[int]
    n_predicted: list[int]
    macro_f1: float


def _filter_contending_classes(scores: Column, max_gap: int) -> Column:
    """Keep classes within ``max_gap`` of the top score; no offset can make the others win."""
    score_gaps = let(
        micros(F.array_max(scores)),
        lambda max_score: F.transform(
            scores,
            lambda score, i: F.struct(
                (max_score - micros(score)).alias("behind"), i.alias("lane")
            ),
        ),
    )
    return F.filter(
        score_gaps, lambda contender: contender["behind"] <= max_gap * MICROS_PER_UNIT
    )


def _apply_offsets(offsets: Column) -> Column:
    """Subtract each contender's offset from its score gap. The smallest entry is the prediction."""
    return F.transform(
        "rivals",
        lambda contender: contender.withField(
            "behind", contender["behind"] - offsets[contender["lane"]] * MICROS_PER_UNIT
        ),
    )


class _OffsetSearch:
    """State shared across search passes: each document's contending classes and the class sizes."""

    def __init__(self, scored: DataFrame, n_classes: int, max_offset: int):
        self._limit = max_offset
        self._n_classes = n_classes
        self._docs = materialize(
            scored.select(
                "actual",
                label_to_index(F.col("labels"), F.col("actual")).alias("own"),
                _filter_contending_classes(F.col("scores"), 2 * max_offset).alias(
                    "rivals"
                ),
            )
        )
        class_sizes = (
            self._docs.groupBy("own")
            .agg(F.count("*"), F.count_distinct("actual"))
            .collect()
        )
        n_actual = {class_index: n_docs for class_index, n_docs, _ in class_sizes}
        self._n_actual = [
            n_actual.get(class_index, 0) for class_index in range(n_classes)
        ]
        self._n_labels = max(1, sum(n_labels for *_, n_labels in class_sizes))

    def best_of(self, trials: list[list[int]]) -> _OffsetResult:
        """Evaluate several sets of offsets in one pass and return the best by macro F1."""
        exploded_trials = F.posexplode(constant_vector(trials, "array<bigint>"))
        prediction_counts = (
            self._docs.select("*", exploded_trials.alias("trial", "offsets"))
            .withColumn("winner", F.array_min(_apply_offsets(F.col("offsets")))["lane"])
            .groupBy("trial", "winner")
            .agg(F.count_if(F.col("winner") == F.col("own")), F.count("*"))
        )
        tp = [[0] * self._n_classes for _ in trials]
        n_predicted = [[0] * self._n_classes for _ in trials]
        for trial, class_index, n_correct, n_docs in prediction_counts.collect():
            tp[trial][class_index], n_predicted[trial][class_index] = n_correct, n_docs
        results = [
            _OffsetResult(
                offsets, trial_tp, trial_counts, self._macro_f1(trial_tp, trial_counts)
            )
            for offsets, trial_tp, trial_counts in zip(trials, tp, n_predicted)
        ]
        return max(results, key=lambda result: result.macro_f1)

    def _macro_f1(self, tp: list[int], n_predicted: list[int]) -> float:
        counts = zip(tp, n_predicted, self._n_actual)
        return (
            sum(
                2 * n_tp / (n_pred + support)
                for n_tp, n_pred, support in counts
                if n_tp
            )
            / self._n_labels
        )

    def _handovers(self, offsets: list[int]) -> DataFrame:
        """Count prediction flips from ``loser`` to ``taker`` when ``mover`` shifts by ``step``."""
        current_offsets = constant_vector(offsets, "bigint")
        ranked = self._docs.withColumn(
            "rivals", F.sort_array(_apply_offsets(current_offsets))
        )
        pairs = ranked.selectExpr(
            "own", "rivals[0] AS first", "posexplode_outer(rivals) AS (place, rival)"
        ).filter(F.col("place") > 0)
        top, contender = F.col("first"), F.col("rival")
        wins_ties = (contender["lane"] < top["lane"]).cast("int")
        min_step = (
            F.floor((contender["behind"] - top["behind"] - wins_ties) / MICROS_PER_UNIT)
            + 1
        )
        flip_counts = pairs.groupBy(
            top["lane"].alias("loser"),
            contender["lane"].alias("taker"),
            min_step.alias("least_step"),
            (F.col("place") == 1).alias("is_next"),
        ).agg(
            F.count("*").alias("n"),
            F.count_if(F.col("own") == top["lane"]).alias("tp_lost"),
            F.count_if(F.col("own") == contender["lane"]).alias("tp_won"),
        )
        # Raising any contender's offset can flip the prediction to that class. Lowering the top
        # class's offset can only flip it to the runner-up.
        step = F.col("step")
        adjusted_class = F.when(step > 0, F.col("taker")).when(
            F.col("is_next"), F.col("loser")
        )
        steps = F.sequence(F.lit(-2 * self._limit), F.lit(2 * self._limit))
        in_range = F.abs(current_offsets[F.col("mover")] + step) <= self._limit
        return (
            flip_counts.withColumn("step", F.explode(steps))
            .withColumn("mover", adjusted_class)
            .filter((F.abs(step) >= F.col("least_step")) & in_range)
        )

    def promising_moves(
        self, current: _OffsetResult, min_gain: float
    ) -> list[tuple[int, int]]:
        """Return each class's best step if its gain alone exceeds ``min_gain``, best gain first."""
        unpivoted = F.expr(
            "stack(2, loser, -n, -tp_lost, taker, n, tp_won) AS (lane, won, right)"
        )
        count_deltas = (
            self._handovers(current.offsets)
            .select("mover", "step", unpivoted)
            .repartition("mover")
            .groupBy("mover", "step", "lane")
            .agg(F.sum("won").alias("won"), F.sum("right").alias("right"))
        )
        tp, n_predicted, n_actual = (
            constant_vector(values, "bigint")[F.col("lane")]
            for values in (current.tp, current.n_predicted, self._n_actual)
        )
        f1_after = f1_or_zero(tp + F.col("right"), n_predicted + F.col("won"), n_actual)
        gain = F.sum(f1_after - f1_or_zero(tp, n_predicted, n_actual)) / self._n_labels
        sort_key = F.struct(-F.col("gain"), F.abs("step"), "step")
        moves = (
            count_deltas.groupBy("mover", "step")
            .agg(F.round(gain, 12).alias("gain"))
            .filter(F.col("gain") > min_gain)
            .groupBy("mover")
            .agg(F.min_by("step", sort_key).alias("step"), F.max("gain").alias("gain"))
        )
        sorted_moves = sorted(
            moves.collect(), key=lambda move: (-move.gain, move.mover)
        )
        return [(move.mover, move.step) for move in sorted_moves]


def _combine_moves(offsets: list[int], moves: list[tuple[int, int]]) -> list[list[int]]:
    """Return the offsets after applying the top 1, 2, 4, ... moves, and after applying all."""
    trials, updated_offsets = [], list(offsets)
    for n_moves, (class_index, step) in enumerate(moves, 1):
        updated_offsets[class_index] += step
        if n_moves.bit_count() == 1 or n_moves == len(moves):
            trials.append(list(updated_offsets))
    return trials


def tune_class_offsets(
    scored: DataFrame,
    candidates: DataFrame,
    max_offset: int = 10,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Return an integer ``score_offset`` per candidate, with macro F1 before and after tuning.

    Offsets range from ``-max_offset`` to ``max_offset``. The search stops when no change to a
    single offset improves macro F1 by more than ``min_gain``.
    """
    n_classes = count_classes(candidates)
    baseline = current = _OffsetResult([], [], [], 0.0)
    if n_classes:
        search = _OffsetSearch(scored, n_classes, max_offset)
        baseline = current = search.best_of([[0] * n_classes])
        while moves := search.promising_moves(current, min_gain):
            current = search.best_of(_combine_moves(current.offsets, moves))
    offset = constant_vector(current.offsets, "bigint")[F.col("label_index")]
    return candidates.select(
        "label",
        offset.alias("score_offset"),
        F.lit(baseline.macro_f1).alias("f1_before"),
        F.lit(current.macro_f1).alias("f1_after"),
    )
