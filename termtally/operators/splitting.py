"""Exact, deterministic stratified sampling.

Documents in each class are ordered by the MD5 hash of ``<seed>:<key>``. This order is
pseudorandom but independent of row order, partitioning and retries. No class is sorted in a
single task: the leading hex digits of the hash divide it into 65,536 uniform buckets, and a
document's rank is its rank within its bucket plus the total size of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators.counting import filter_labelled
from termtally.operators.joins import (
    join_classes,
    join_document_values,
    materialize_and_measure,
)
from termtally.operators.reuse import count_rows, pin

DEFAULT_RATIO = 0.8
DEFAULT_SEED = 42
BUCKET_DIGITS = 4


def _with_random_sort_key(docs: DataFrame, seed: int, key: Column | None) -> DataFrame:
    """Return labelled documents with a sort key, ``_draw``, and its hash prefix, ``_bucket``."""
    key_str = (F.col("doc_id") if key is None else key).cast("string")
    sort_key = F.concat(F.md5(F.concat(F.lit(f"{seed}:"), key_str)), key_str)
    keyed_docs = filter_labelled(docs).withColumn("_draw", sort_key)
    return keyed_docs.withColumn("_bucket", F.substring("_draw", 1, BUCKET_DIGITS))


def _compute_bucket_offsets(keyed_docs: DataFrame, classes: list[str]) -> DataFrame:
    """Return each bucket's ``_size``, offset within its class (``_before``) and ``class_size``."""
    running_window = Window.partitionBy(*classes).orderBy("_bucket")
    class_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes = keyed_docs.groupBy(*classes, "_bucket").agg(F.count("*").alias("_size"))
    return sizes.withColumns(
        {
            "_before": F.sum("_size").over(running_window) - F.col("_size"),
            "class_size": F.sum("_size").over(class_window),
        }
    )


def _rank_within_class(bucketed: DataFrame, classes: list[str]) -> DataFrame:
    """Add the within-class ``rank`` to documents already joined to their bucket offsets."""
    bucket_rank = F.row_number().over(
        Window.partitionBy(*classes, "_bucket").orderBy("_draw")
    )
    return bucketed.withColumn("rank", F.col("_before") + bucket_rank - 1)


def with_class_ranks(docs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add each labelled document's random, zero-based ``rank`` in its class and ``class_size``.

    Ranks are computed on keys only and joined back to avoid sorting text. Rows with the same id
    and label count as one document and get the same rank.
    """
    keyed_docs = _with_random_sort_key(
        docs.select("doc_id", "label").distinct(), seed, None
    )
    # An inner join would push a null filter down to one side and prevent scan reuse.
    bucketed = keyed_docs.join(
        _compute_bucket_offsets(keyed_docs, ["label"]), ["label", "_bucket"], "left"
    )
    ranks = materialize_and_measure(
        _rank_within_class(bucketed, ["label"]).select(
            "doc_id", "label", "rank", "class_size"
        )
    )
    return join_document_values(docs, ranks, ["label"]).select(
        *docs.columns, "rank", "class_size"
    )


def assign_folds(docs: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold``, assigning documents round-robin within each class."""
    return with_class_ranks(docs, seed).select(
        *docs.columns, (F.col("rank") % n_folds).alias("fold")
    )


def _cuts(keyed_docs: DataFrame, classes: list[str], ranks: Column) -> DataFrame:
    """Return the ``_draw`` cutoff where each given rank starts, with ``rank`` and ``class_size``.

    ``ranks`` is an array that may depend on ``class_size``. Only buckets containing those ranks
    are sorted. If every rank is first in its bucket, the bucket prefixes serve as the cutoffs.
    """
    first_rank = F.col("_before")
    last_rank = F.col("_before") + F.col("_size") - 1
    cutoff_buckets = _compute_bucket_offsets(keyed_docs, classes).filter(
        F.exists(ranks, lambda n: n.between(first_rank, last_rank))
    )
    cutoff_buckets = pin(cutoff_buckets)
    if not count_rows(
        cutoff_buckets.filter(
            F.exists(ranks, lambda n: n.between(first_rank + 1, last_rank))
        )
    ):
        return cutoff_buckets.selectExpr(
            *classes, "_bucket AS _draw", "_before AS rank", "class_size"
        )
    candidates = _rank_within_class(
        join_classes(keyed_docs, cutoff_buckets, [*classes, "_bucket"]), classes
    )
    cutoffs = candidates.filter(F.array_contains(ranks, F.col("rank")))
    return cutoffs.select(*classes, "_draw", "rank", "class_size")


def nested_shares(
    docs: DataFrame, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``min_percent``, the smallest of ``percents`` whose sample includes the document.

    Each sample is a class's first ``floor(size * percent / 100)`` documents, so samples are nested.
    As in ``stratified_split``, cutoffs are computed from keys only and no text is shuffled.
    """

    def get_sample_size(percent: Column) -> Column:
        return F.call_function("div", F.col("class_size") * percent, F.lit(100))

    keyed_docs = _with_random_sort_key(docs, seed, None)
    percents = F.lit(sorted(percents))
    cutoffs = _cuts(
        keyed_docs, ["label"], F.transform(percents, get_sample_size)
    ).groupBy("label", "class_size")
    cutoffs = cutoffs.agg(F.collect_list(F.struct("_draw", "rank")).alias("_cuts"))
    last_cutoff_rank = F.array_max(
        F.filter("_cuts", lambda cutoff: cutoff["_draw"] <= F.col("_draw"))["rank"]
    )
    matching_percents = F.filter(
        percents,
        lambda percent: last_cutoff_rank.isNull()
        | (get_sample_size(percent) > last_cutoff_rank),
    )
    min_percent = F.array_min(matching_percents).alias("min_percent")
    return join_classes(keyed_docs, cutoffs, how="left").select(
        *docs.columns, min_percent
    )


def stratified_split(
    docs: DataFrame,
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    key: Column | None = None,
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``floor(ratio * size)`` of each class, else ``test``.

    Each class's cutoff, at its first test document, is computed from keys only. Documents are
    compared with it in their existing partitions, so text is never shuffled. ``key`` identifies
    a document within its class and defaults to ``doc_id``. Unlabelled rows are dropped.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must be between 0 and 1, not {ratio}")
    classes = [*by, "label"]
    keyed_docs = _with_random_sort_key(docs, seed, key)
    n_train = F.floor(F.col("class_size") * float(ratio))
    cutoffs = _cuts(keyed_docs, classes, F.array(n_train)).select(
        *classes, F.col("_draw").alias("_cut")
    )
    split = F.when(F.col("_draw") >= F.col("_cut"), "test").otherwise("train")
    return join_classes(keyed_docs, cutoffs, classes, "left").select(
        *docs.columns, split.alias("split")
    )


def train_and_test(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets defined by the ``split`` column."""
    train = docs.filter(F.col("split") == "train").drop("split")
    test = docs.filter(F.col("split") == "test").drop("split")
    return train, test


def compute_split_sizes(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_train`` and ``n_test`` per class from the ``split`` column."""
    return docs.groupBy(*by, "label").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )


def summarize_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return per-class training and test sizes, with ``n_both`` counting documents in both sets."""
    train_ids = filter_labelled(train).select(
        "label", "doc_id", F.lit(True).alias("in_train")
    )
    test_ids = filter_labelled(test).select(
        "label", "doc_id", F.lit(True).alias("in_test")
    )
    sizes = (
        train_ids.join(test_ids, ["label", "doc_id"], "full")
        .groupBy("label")
        .agg(
            F.count("in_train").alias("n_train"),
            F.count("in_test").alias("n_test"),
            F.count_if(F.col("in_train") & F.col("in_test")).alias("n_both"),
        )
    )
    return sizes.withColumn(
        "train_share", F.col("n_train") / (F.col("n_train") + F.col("n_test"))
    )
