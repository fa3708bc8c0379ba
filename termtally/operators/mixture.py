"""Fitting the count model by expectation-maximization (Nigam et al., 2000).

Each unlabelled document contributes to every class, weighted by its posterior, so the counts are
dense. They are stored as one row per term with an array indexed by class, and the vocabulary
stays distributed. As in a tally, the null-term row holds the document counts.

Documents are materialized once, in blocks (see ``blocks``). Each block's posteriors and expected
counts are computed in the same task, so an iteration shuffles neither tokens nor posteriors.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import best_lane
from termtally.functions.tokens import append_document_marker
from termtally.functions.vectors import vector_sum
from termtally.operators.blocks import Block, Blocks, normalize_log_scores
from termtally.operators.joins import Measured, join_classes, materialize_and_measure
from termtally.operators.model import Model, train
from termtally.operators.ranking import count_classes, index_labels
from termtally.operators.reuse import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Mixture:
    """The unlabelled documents and the state that stays constant across EM iterations.

    Attributes:
        docs: the documents, each with the document marker among its tokens.
        width: the number of classes.
        n_terms: the vocabulary size used for smoothing.
        anchor: labelled ``counts`` for the terms in ``docs``, added in every iteration.
        other_tokens: per-class labelled token counts for terms that do not occur in ``docs``.
    """

    docs: Blocks
    width: int
    n_terms: int
    anchor: DataFrame
    other_tokens: list[float]

    def improve(self, counts: Measured) -> Measured:
        """Run one EM iteration, weighting each document by its posteriors under ``counts``."""
        score_block = self._scoring(counts)
        expected_counts = self.docs.per_term(
            lambda block: [
                block.sum_per_term(normalize_log_scores(score_block(block))[0])
            ],
            "counts array<double>",
            self.docs.send(counts),
        )
        combined = expected_counts.unionByName(self.anchor).repartition(
            self.docs.n_blocks, "term"
        )
        return materialize_and_measure(
            combined.groupBy("term").agg(
                vector_sum("counts", self.width).alias("counts")
            )
        )

    def score(self, counts: Measured, alpha: float = 1.0) -> DataFrame:
        """Compute each document's ``scores`` from ``counts`` with additive smoothing ``alpha``."""
        score_block = self._scoring(counts, alpha)
        scored = self.docs.per_document(
            lambda block: [score_block(block)],
            "scores array<double>",
            self.docs.send(counts),
        )
        return scored.select("doc_id", "scores")

    def _scoring(
        self, counts: Measured, alpha: float = 1.0
    ) -> Callable[[Block], np.ndarray]:
        """Build a scoring function for blocks that have received ``counts`` through ``send``."""
        n_classes = self.width
        is_marker = F.col("term").isNull()
        totals = dict(
            counts.rows.groupBy(is_marker)
            .agg(vector_sum("counts", n_classes))
            .collect()
        )
        n_docs = totals.get(True, [1.0] * n_classes)
        n_tokens = totals.get(False, [0.0] * n_classes)
        unseen_log_probs = [
            -math.log(max(1.0, (token_count + other_count) / alpha + self.n_terms))
            for token_count, other_count in zip(n_tokens, self.other_tokens)
        ]
        log_priors = [math.log(max(n / sum(n_docs), math.ulp(0.0))) for n in n_docs]

        def score_block(block: Block) -> np.ndarray:
            weights = np.log1p(block.matrix("counts", block.n_terms, n_classes) / alpha)
            weights[block.terms().is_null().to_numpy(zero_copy_only=False)] = log_priors
            weight_sums = block.sum_per_document(
                lambda _, term_indices: weights.take(term_indices, axis=0), n_classes
            )
            return weight_sums + np.outer(block.lengths - 1, unseen_log_probs)

        return score_block


def _build_dense_counts(
    model: Model, classes: DataFrame, n_classes: int, docs: Blocks
) -> DataFrame:
    """Build dense labelled ``counts`` over the combined labelled and unlabelled vocabulary.

    ``in_docs`` flags the terms that occur in the unlabelled documents.
    """
    class_indices = F.sequence(F.lit(0), F.lit(n_classes - 1))
    entry = F.when(
        F.col("n").isNotNull(), F.struct(F.col("label_index").cast("int"), "n")
    )
    doc_terms = docs.vocabulary.select("term").distinct()
    return materialize(
        join_classes(model.to_tally(), classes)
        .unionByName(doc_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("by_lane"),
            F.bool_or(F.col("n").isNull() | F.col("term").isNull()).alias("in_docs"),
        )
        .select(
            "term",
            "in_docs",
            F.transform(
                class_indices,
                lambda i: F.coalesce(F.col("by_lane")[i].cast("double"), F.lit(0.0)),
            ).alias("counts"),
        )
    )


def fit_semi_supervised_em(
    labelled: DataFrame, unlabelled: DataFrame, n_iterations: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Fit one model to labelled and unlabelled documents together.

    Returns the final tally of fractional counts and its predictions for the unlabelled documents.
    Uses add-one smoothing over the combined vocabulary.
    """
    model = train(labelled)
    docs = unlabelled.select("doc_id", "tokens")
    classes = index_labels(model.class_stats.select("label"))
    n_classes = count_classes(classes)
    if not n_classes:
        null_predictions = {
            "predicted": F.lit(None).cast("string"),
            "score": F.lit(None).cast("double"),
        }
        tally = model.to_tally().withColumn("n", F.col("n").cast("double"))
        return tally, docs.select("doc_id").withColumns(null_predictions)

    blocks = Blocks.of(
        docs.withColumn("tokens", append_document_marker(F.col("tokens"))), n_classes
    )
    dense_counts = _build_dense_counts(model, classes, n_classes, blocks)
    initial_counts = materialize_and_measure(
        dense_counts.filter("in_docs").drop("in_docs")
    )
    labelled_only_counts = dense_counts.filter("NOT in_docs").drop("in_docs")
    vocab_stats = (
        dense_counts.groupBy("in_docs")
        .agg(F.count("term"), vector_sum("counts", n_classes))
        .collect()
    )
    n_terms = sum(n for _, n, _ in vocab_stats)
    other_tokens = next(
        (sums for in_docs, _, sums in vocab_stats if not in_docs), [0.0] * n_classes
    )
    mixture = Mixture(blocks, n_classes, n_terms, initial_counts.rows, other_tokens)

    counts = initial_counts
    for _ in range(n_iterations):
        counts = mixture.improve(counts)

    tally = (
        counts.rows.unionByName(labelled_only_counts)
        .select("term", F.posexplode("counts").alias("label_index", "n"))
        .filter(F.col("n") > 0)
    )
    scored = mixture.score(counts).withColumn("label_index", best_lane(F.col("scores")))
    predictions = join_classes(scored, classes, ["label_index"], "left").select(
        "doc_id",
        F.col("label").alias("predicted"),
        F.get("scores", "label_index").alias("score"),
    )
    return (
        join_classes(tally, classes, ["label_index"]).select("label", "term", "n"),
        predictions,
    )
