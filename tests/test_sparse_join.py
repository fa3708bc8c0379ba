"""Check that Bloom filter joins match a plain join while shuffling few rows."""

import pytest

from termtally.operators.joins import BROADCAST_SETTING, materialize_and_measure
from termtally.operators.sparse_join import join_sparse
from tests.comparing import assert_rows
from tests.plans import count_shuffled_rows


def texts(spark, n_rows):
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id AS doc_id", "'text ' || id AS text"
    )


def edits(spark, end_id, step):
    return spark.range(0, end_id, step).selectExpr(
        "int(id) AS doc_id", "id % 7 AS edit"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("budget", [0, 200, 1 << 20])
def test_sparse_join_matches_plain_join(spark, configure, how, budget):
    configure({BROADCAST_SETTING: budget})
    left_df = (
        texts(spark, 300)
        .union(texts(spark, 20))
        .union(spark.sql("SELECT NULL, 'no id'"))
    )
    right_df = (
        edits(spark, 400, 10)
        .union(edits(spark, 30, 5))
        .union(spark.sql("SELECT NULL, 1"))
    )
    expected_df = left_df.join(right_df, "doc_id", how)
    result_df = join_sparse(left_df, materialize_and_measure(right_df), ["doc_id"], how)
    assert result_df.columns == expected_df.columns
    assert_rows(result_df, list(map(tuple, expected_df.collect())))


@pytest.mark.parametrize(
    "n_edits, budget, most",
    [(0, 1 << 20, 0), (1000, 1 << 20, 1250), (1000, 4800, 2500)],
)
def test_most_unmatched_rows_are_not_shuffled(spark, configure, n_edits, budget, most):
    configure({BROADCAST_SETTING: budget, "spark.sql.adaptive.enabled": False})
    joined_df = join_sparse(
        texts(spark, 20_000),
        materialize_and_measure(edits(spark, 20 * n_edits, 20)),
        ["doc_id"],
    )
    assert n_edits <= count_shuffled_rows(joined_df, "text") <= most
    assert tuple(joined_df.selectExpr("count(*)", "count(edit)").first()) == (
        20_000,
        n_edits,
    )


def test_full_outer_join_is_rejected(spark):
    with pytest.raises(ValueError, match="full"):
        join_sparse(
            texts(spark, 1),
            materialize_and_measure(edits(spark, 1, 1)),
            ["doc_id"],
            "full",
        )
