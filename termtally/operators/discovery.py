"""Cluster unlabelled documents into proposed classes by fitting the count model unsupervised.

Standard expectation-maximization performs poorly on text: a document's rare terms are counted in
its own cluster and bias it toward that cluster, so assignments never leave their initialization.
Here each document is scored against leave-one-out counts, as in collapsed variational inference
(Asuncion et al., 2009). The full vocabulary is used, and each cluster is smoothed toward the
corpus-wide distribution.

Documents are stored once, in blocks (see ``blocks``), and their memberships are co-partitioned with
them. Each pass shuffles only counts, one row per block and term. A term that occurs in a single
document has a leave-one-out count of zero, so its counts are not sent back to the blocks, which
roughly halves the table that is sent.
"""

import logging
import math
import sys
from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import MICROS_PER_UNIT, micros
from termtally.functions.tokens import append_document_marker
from termtally.functions.vectors import array_from_template, vector_sum, vector_total
from termtally.operators.blocks import (
    Block,
    Blocks,
    normalize_log_scores,
    store_by_block,
)
from termtally.operators.corpus import with_distinct_tokens
from termtally.operators.joins import (
    Measured,
    join_summary,
    join_classes,
    estimate_row_bytes,
)
from termtally.operators.ranking import get_top_k_per_group
from termtally.operators.reuse import create_literal_table, materialize, observed
from termtally.operators.splitting import DEFAULT_SEED
from termtally.sources.storage import scratch_folder

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Damping factor. Updates are synchronous, so similar documents would oscillate with a full step.
STEP = 0.7
MEMBERSHIP = "weights array<double>, cluster bigint, membership double, length bigint, fit double"


def _sample_cluster_seeds(blocks: Blocks, n_clusters: int, seed: int) -> DataFrame:
    """Initialize each cluster with a single random document, weighting the sample by length."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), 1 << 40) + 1) / (1 << 40)
    sampling_key = F.log(uniform) / (F.size("tokens") - 1 + 0.01)
    ranked_docs = blocks.documents.orderBy(sampling_key.desc(), "doc_id").select(
        "block", "place"
    )
    rows = [
        (*row, [float(i == cluster) for i in range(n_clusters)])
        for cluster, row in enumerate(ranked_docs.limit(n_clusters).collect())
    ]
    schema = ranked_docs.withColumn("weights", F.array(F.lit(0.0))).schema
    return create_literal_table(ranked_docs.sparkSession, rows, schema).repartition(
        blocks.n_blocks, "block"
    )


def _compute_cluster_counts(
    blocks: Blocks, weights: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute each term's document frequency (``heat``) and weighted ``counts`` per cluster."""

    def count_block_terms(block: Block) -> list[np.ndarray]:
        doc_weights = block.matrix("weights", block.n_docs, n_clusters)
        return [block.sum_per_term(doc_weights), np.bincount(block.tokens)]

    partial_counts = blocks.per_term(
        count_block_terms, "counts array<double>, heat bigint", weights
    )
    agg_exprs = vector_sum("counts", n_clusters).alias("counts"), F.sum("heat").alias(
        "heat"
    )
    return (
        partial_counts.repartition(blocks.n_blocks, "term")
        .groupBy("term")
        .agg(*agg_exprs)
    )


def _store_counts(
    counts: DataFrame, n_clusters: int
) -> tuple[DataFrame, Measured, dict]:
    """Materialize the counts; return all rows, the rows of multi-document terms, and the totals.

    The marker (the null term) occurs in every document. In the totals, ``n_docs`` holds its
    counts per cluster, and ``sizes`` holds the summed counts of all other terms.
    """
    sum_template = "nvl(sum(if(term {}, counts[{{lane}}], NULL)), 0)"
    is_shared = F.expr("heat > 1 AND term IS NOT NULL")
    stored, totals = observed(
        counts,
        materialize,
        n_docs=array_from_template(sum_template.format("IS NULL"), n_clusters),
        sizes=array_from_template(sum_template.format("IS NOT NULL"), n_clusters),
        all_terms=F.expr("nvl(sum(if(term IS NULL, NULL, heat)), 1)"),
        n_rows=F.count(F.when(is_shared, 1)),
        n_bytes=F.zeroifnull(F.sum(F.when(is_shared, estimate_row_bytes(counts)))),
    )
    return (
        stored,
        Measured(stored.filter(is_shared), totals["n_rows"], totals["n_bytes"]),
        totals,
    )


def _compute_cluster_scores(
    block: Block, weights: np.ndarray, totals: dict
) -> np.ndarray:
    """Score each document against every cluster using leave-one-out counts.

    A score is ``log(cluster prior * cluster likelihood / corpus likelihood)``.
    """
    n_docs = np.array(totals["n_docs"])
    n_clusters = weights.shape[1]
    counts = block.matrix("counts", block.n_terms, n_clusters)
    scales = np.zeros(block.n_terms)
    for term_indices, doc_freq in block.given("heat"):
        scales[term_indices] = n_clusters / doc_freq.to_numpy()

    def compute_term_scores(
        doc_indices: np.ndarray, term_indices: np.ndarray
    ) -> np.ndarray:
        other_counts = counts.take(term_indices, axis=0)
        other_counts -= weights.take(doc_indices, axis=0)
        other_counts *= scales[term_indices, None]
        return np.log1p(np.maximum(other_counts, 0, out=other_counts), out=other_counts)

    lengths = block.lengths[:, None] - 1
    sizes = np.maximum(np.array(totals["sizes"]) - lengths * weights, 0)
    scores = -lengths * np.log1p(sizes * n_clusters / totals["all_terms"])
    scores += np.log((n_docs + 1) / (n_docs.sum() + n_clusters))
    scores += block.sum_per_document(compute_term_scores, n_clusters)
    return scores


def _update_memberships(totals: dict, step: float, block: Block) -> list[np.ndarray]:
    """Move ``weights`` one step toward the posteriors and return the ``MEMBERSHIP`` columns."""
    weights = block.matrix("weights", block.n_docs, len(totals["n_docs"]))
    posteriors, log_likelihood = normalize_log_scores(
        _compute_cluster_scores(block, weights, totals)
    )
    weights += step * (posteriors - weights)
    cluster = np.rint(posteriors * MICROS_PER_UNIT).argmax(axis=1)
    return [weights, cluster, posteriors.max(axis=1), block.lengths - 1, log_likelihood]


def _store_memberships(
    memberships: DataFrame, folder: str, n_blocks: int
) -> tuple[DataFrame, float]:
    """Store the memberships by block and return them with the log likelihood per term."""
    store = partial(store_by_block, path=f"{folder}/rows", n_blocks=n_blocks)
    mean_log_likelihood = F.zeroifnull(F.try_divide(F.sum("fit"), F.sum("length")))
    stored, totals = observed(memberships, store, per_term=mean_log_likelihood)
    return stored, totals["per_term"]


def _get_top_terms(counts: DataFrame, n_clusters: int, k: int) -> DataFrame:
    """Return the ``k`` terms contributing most to each cluster's KL divergence from the corpus."""
    terms = counts.dropna(subset=["term"])
    sizes = terms.agg(vector_sum("counts", n_clusters).alias("sizes"))
    cluster_terms = (
        join_summary(terms, sizes)
        .withColumn(
            "overall", vector_total(F.col("counts")) / vector_total(F.col("sizes"))
        )
        .select(
            "term", "overall", "sizes", F.posexplode("counts").alias("cluster", "n")
        )
    )
    term_prob = F.try_divide("n", F.get("sizes", "cluster"))
    contributions = cluster_terms.withColumn(
        "pull", micros(term_prob * F.log(term_prob / F.col("overall")))
    )
    top_terms = get_top_k_per_group(
        contributions.filter("pull > 0"),
        ["cluster"],
        [F.desc("pull"), F.col("term")],
        k,
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("cluster").agg(
        F.concat_ws(" ", sorted_terms).alias("top_terms")
    )


def discover_classes(
    docs: DataFrame,
    n_clusters: int = 32,
    tolerance: float = 0.002,
    max_passes: int = 100,
    n_top_terms: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each document to its most likely ``cluster``, with the posterior as ``membership``.

    ``cluster_docs`` and ``top_terms`` describe the cluster so that an editor can name it. A term
    counts once per document. Fitting stops when a pass changes the log likelihood per term by
    less than ``tolerance``, or with a warning after ``max_passes``.
    """
    marked_docs = with_distinct_tokens(docs).withColumn(
        "tokens", append_document_marker(F.col("tokens"))
    )
    blocks = Blocks.of(marked_docs.select("doc_id", "tokens"), n_clusters)
    memberships = _sample_cluster_seeds(blocks, n_clusters, seed)
    objective = math.inf
    with ExitStack() as cleanup_stack:
        for iteration in range(max_passes):
            weights = memberships.select("block", "place", "weights")
            counts = _compute_cluster_counts(blocks, weights, n_clusters)
            counts, shared_counts, totals = _store_counts(counts, n_clusters)
            update_block = partial(
                _update_memberships, totals, STEP if iteration else 1.0
            )
            updated = blocks.per_document(
                update_block, MEMBERSHIP, weights, blocks.send(shared_counts)
            )
            # Delete the previous pass's memberships as soon as the new ones are stored.
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    scratch_folder(docs.sparkSession, "memberships")
                )
                memberships, mean_log_likelihood = _store_memberships(
                    updated, folder, blocks.n_blocks
                )
            # The first pass only assigns documents to seeds, so the convergence check ignores it.
            prev_objective, objective = objective, (
                mean_log_likelihood if iteration else math.inf
            )
            if abs(objective - prev_objective) < tolerance:
                break
        else:
            log.warning("the clusters were still changing after %d passes", max_passes)
        assignments = materialize(memberships.select("doc_id", "cluster", "membership"))

    sizes = assignments.groupBy("cluster").agg(F.count("*").alias("cluster_docs"))
    clusters = sizes.join(
        _get_top_terms(counts, n_clusters, n_top_terms), "cluster", "left"
    )
    enriched = join_classes(assignments, clusters, ["cluster"])
    return enriched.select(*assignments.columns, "cluster_docs", "top_terms")
