"""Approximate vocabulary statistics and models, using memory independent of vocabulary size."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.tokens import hash_tokens
from termtally.operators.counting import filter_labelled
from termtally.operators.joins import with_totals
from termtally.operators.model import Model, train
from termtally.operators.reuse import materialize

DEFAULT_BUCKETS = 1 << 20

# The error of a frequent-items sketch with m entries is at most 3.5 / m of the total token count.
SKETCH_ERROR_FACTOR = 3.5


def _explode_tokens(docs: DataFrame) -> DataFrame:
    return filter_labelled(docs).select(
        "label", F.explode_outer("tokens").alias("term")
    )


def approx_vocab_sizes(docs: DataFrame, log_registers: int = 15) -> DataFrame:
    """Return exact ``n_tokens`` per class, and estimated distinct terms per class and overall.

    Only one HyperLogLog sketch per class is shuffled, and their union gives the overall
    estimate. The standard error is ``1.04 / sqrt(2 ** log_registers)``, 0.6% by default.
    """
    # Hash the terms first, because the sketch ignores empty strings.
    term_hash = F.when(F.col("term").isNotNull(), F.xxhash64("term"))
    sketches = (
        _explode_tokens(docs)
        .groupBy("label")
        .agg(
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg(term_hash, log_registers).alias("sketch"),
        )
    )
    overall_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return with_totals(materialize(sketches), est_all_terms=overall_estimate).select(
        "label",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("est_terms"),
        "est_all_terms",
    )


def approx_frequent_terms(
    docs: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of a class's tokens, with ``est_n``.

    There are no false negatives, and no term below ``min_share - tolerance`` is returned. The
    error of each estimated count is less than ``tolerance`` times the class's token count.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must be positive and below min_share")
    max_error = tolerance / 2
    k = int(1 / (min_share - tolerance)) + 1
    max_items_tracked = max(k, int(SKETCH_ERROR_FACTOR / max_error) + 1)
    top_k = F.expr(f"approx_top_k(term, {k}, {max_items_tracked})")
    return (
        _explode_tokens(docs)
        .dropna(subset=["term"])
        .groupBy("label")
        .agg(top_k.alias("top"), F.count("*").alias("n_tokens"))
        .select("label", F.inline("top").alias("term", "est_n"), "n_tokens")
        .filter(F.col("est_n") >= (min_share - max_error) * F.col("n_tokens"))
    )


def train_hashed(docs: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> Model:
    """Train the documented model with feature hashing and at most ``n_buckets`` counters per class.

    Hash collisions would understate the vocabulary size in the denominator, so it is estimated
    from the fraction of empty buckets (linear counting).
    """
    model = train(docs.withColumn("tokens", hash_tokens(F.col("tokens"), n_buckets)))
    fill_ratio = F.least(F.col("n_terms"), F.lit(n_buckets - 0.5)) / n_buckets
    n_terms = F.least(
        F.round(-n_buckets * F.log1p(-fill_ratio)).cast("bigint"), F.col("n_tokens")
    )
    stats = model.class_stats.withColumn("n_terms", n_terms)
    return replace(model, class_stats=stats, n_buckets=n_buckets)
