"""Tests that each built-in query matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests.comparing import assert_matches_sql
from tests.queries import QUERIES, SQL
from tests.samples import (
    make_edge_case_tables,
    make_tables_without_training_text,
    write_data_folder,
)

FORBIDDEN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Queries that must still return the expected rows when no class can be predicted.
NO_CANDIDATE_QUERIES = (
    "classify_with_saved_model",
    "compare_presets",
    "cross_validate",
    "detect_novel_stories",
    "identify_language",
    "learned_linear_baseline",
    "pruning_sweep",
    "retrain_from_reviews",
    "route_by_confidence",
    "self_training",
    "summary_metrics",
)
CASES = [
    *product(QUERIES, ["sample", "awkward"]),
    *product(NO_CANDIDATE_QUERIES, ["textless"]),
]


def check_query(spark, name, folder):
    result_df = QUERIES[name](spark, str(folder))
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], folder)
    else:
        assert result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN_NODES if node in plan]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Run the selected checks in a thread pool, since on small tables they mostly wait for Spark."""
    folders = {
        "sample": data_root / "sf0.001",
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
        ),
        "textless": write_data_folder(
            tmp_path_factory.mktemp("textless"), make_tables_without_training_text()
        ),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(check_query, spark, name, folders[data])
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", CASES)
def test_query_returns_expected_result(outcomes, name, data):
    outcomes[name, data].result()
