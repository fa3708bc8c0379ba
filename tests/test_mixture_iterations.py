"""Tests for shuffle behaviour and empty input in expectation-maximization iterations."""

import pytest

from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.mixture import fit_semi_supervised_em
from tests.comparing import assert_rows
from tests.plans import get_node_types_with_column, spy_on_checkpoints
from tests.samples import documents, stories


@pytest.mark.parametrize("budget", [600, 1 << 20])
def test_iterations_do_not_shuffle_documents_or_tokens(
    spark, configure, monkeypatch, budget
):
    configure({BROADCAST_SETTING: budget, "spark.sql.adaptive.enabled": False})
    node_types_per_plan = spy_on_checkpoints(
        spark,
        monkeypatch,
        lambda df: get_node_types_with_column(df, "doc_id")
        | get_node_types_with_column(df, "tokens"),
    )
    labelled, unlabelled = (
        documents(spark, stories(seed, ["a", "b"], 40)) for seed in (1, 2)
    )
    fit_semi_supervised_em(labelled, unlabelled, n_iterations=2)
    node_types = set().union(*node_types_per_plan)
    assert node_types and "Exchange" not in node_types


def test_labelled_counts_are_unchanged_without_unlabelled_documents(spark):
    labelled = documents(spark, [(1, "a", "x x")])
    counts_df, predictions = fit_semi_supervised_em(
        labelled, documents(spark, []), n_iterations=1
    )
    assert_rows(counts_df, [("a", "x", 2.0), ("a", None, 1.0)])
    assert_rows(predictions, [])
