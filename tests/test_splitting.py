"""Tests for exact stratified sampling."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from termtally.operators import splitting
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.reuse import create_literal_table
from termtally.sources.buckets import write_bucketed
from tests.comparing import assert_rows
from tests.plans import get_node_types_with_column

TRAIN_SIZES = {1: 0, 2: 1, 3: 2, 5: 4, 10: 8, 12: 9, 200: 160, 263: 210, 305: 244}
ROWS = [(size * 1000 + i, str(size)) for size in TRAIN_SIZES for i in range(size)]


@pytest.fixture
def docs(spark):
    return create_literal_table(
        spark, [*ROWS, (7, None)], "doc_id bigint, label string"
    )


def expected_ranks(seed):
    for size in TRAIN_SIZES:
        ids = [doc_id for doc_id, label in ROWS if label == str(size)]
        ids.sort(key=lambda doc_id: md5(f"{seed}:{doc_id}".encode()).hexdigest())
        yield from ((doc_id, str(size), rank, size) for rank, doc_id in enumerate(ids))


@pytest.mark.parametrize("digits", [1, 4])
def test_bucketed_ranks_match_full_class_sort(docs, monkeypatch, digits):
    monkeypatch.setattr(splitting, "BUCKET_DIGITS", digits)
    ranks = list(expected_ranks(5))
    assert_rows(splitting.with_class_ranks(docs.repartition(5), seed=5), ranks)
    expected_splits = [
        (doc_id, label, "train" if rank < TRAIN_SIZES[size] else "test")
        for doc_id, label, rank, size in ranks
    ]
    assert_rows(
        splitting.stratified_split(docs.repartition(3), seed=5), expected_splits
    )


def test_split_sizes_are_exact(docs, any_size):
    sizes = splitting.compute_split_sizes(splitting.stratified_split(docs))
    assert_rows(sizes, [(str(size), n, size - n) for size, n in TRAIN_SIZES.items()])


@pytest.mark.parametrize("ratio, side", [(0, "test"), (1, "train")])
def test_extreme_ratios(docs, ratio, side):
    split_df = splitting.stratified_split(docs, ratio)
    assert_rows(split_df.groupBy("split").count(), [(side, len(ROWS))])


def test_out_of_range_ratio_is_rejected(docs):
    with pytest.raises(ValueError, match="ratio"):
        splitting.stratified_split(docs, 80)


@pytest.mark.parametrize("budget, bucketed", [(1 << 20, False), (0, False), (0, True)])
def test_assign_folds_does_not_sort_content_column(docs, configure, budget, bucketed):
    configure({BROADCAST_SETTING: budget, "spark.sql.adaptive.enabled": False})
    content_df = docs.withColumn("content", F.format_string("text %d", "doc_id"))
    folds_df = splitting.assign_folds(
        write_bucketed(content_df, "doc_id") if bucketed else content_df, 5
    )
    expected = [
        (i, label, f"text {i}", rank % 5) for i, label, rank, _ in expected_ranks(42)
    ]
    assert_rows(folds_df, expected)
    node_types = get_node_types_with_column(folds_df, "content") & {
        "Sort",
        "Window",
        "Exchange",
    }
    assert node_types == (set() if budget or bucketed else {"Exchange"})


def test_duplicates_share_rank_and_ids_are_ranked_per_class(spark, any_size):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b")]
    ranked_df = splitting.with_class_ranks(
        create_literal_table(spark, rows, "doc_id bigint, label string")
    )
    assert_rows(
        ranked_df.drop("rank"), [(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, "b", 2)]
    )
    assert_rows(
        ranked_df.select("label", "rank"), [("a", 0), ("a", 0), ("b", 0), ("b", 1)]
    )
