"""Tests for class discovery passes: shuffle behaviour and invariance to block layout."""

import pytest

from termtally.operators import blocks, discovery
from termtally.operators.joins import BROADCAST_SETTING
from termtally.sources import storage
from tests.comparing import assert_rows
from tests.plans import get_physical_plan, get_node_types_with_column
from tests.samples import documents, stories

STORIES = [*stories(4, ["a", "b", "c"], 60), (999, None, [])]


@pytest.mark.parametrize("budget", [600, 1 << 20])
def test_pass_does_not_explode_tokens_or_shuffle_documents(
    spark, configure, monkeypatch, budget
):
    configure({BROADCAST_SETTING: budget, "spark.sql.adaptive.enabled": False})
    original_observed, plans = discovery.observed, []

    def observed_spy(df, *args, **metrics):
        plans.append(
            (
                get_physical_plan(df),
                get_node_types_with_column(df, "weights")
                | get_node_types_with_column(df, "doc_id"),
            )
        )
        return original_observed(df, *args, **metrics)

    monkeypatch.setattr(discovery, "observed", observed_spy)
    discovery.discover_classes(documents(spark, STORIES), n_clusters=2, max_passes=2)
    assert len(plans) == 4
    assert all(
        "Generate" not in plan and "Exchange" not in node_types
        for plan, node_types in plans[2:]
    )


def test_smaller_blocks_produce_same_clusters(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    docs = documents(spark, STORIES)
    expected = discovery.discover_classes(docs, n_clusters=3, max_passes=2).collect()
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 15_000 // n_cores)
    monkeypatch.setattr(blocks, "CELLS_PER_RUN", 7)
    assert blocks.Blocks.of(docs, 3).n_blocks > n_cores
    assert_rows(discovery.discover_classes(docs, n_clusters=3, max_passes=2), expected)
    assert not storage.glob_exists(
        spark, f"{storage.shared_folder(spark)}/memberships-*"
    )


def test_empty_input_produces_no_clusters(spark):
    assert (
        discovery.discover_classes(documents(spark, []), n_clusters=2).collect() == []
    )
