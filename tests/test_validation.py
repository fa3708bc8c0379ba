"""Tests for model validation: scan counts, lookup contents, and null and duplicate handling.

All documents are synthetic test data.
"""

from functools import reduce
from itertools import product
from math import log

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.lookup import Lookup
from termtally.operators.splitting import assign_folds, with_class_ranks
from termtally.operators.sweeps import compare_presets
from termtally.operators.validation import cross_validate, leave_one_out
from termtally.sources.tables import write_table
from tests.brute_force import Counts, winner
from tests.comparing import assert_rows
from tests.plans import iter_plan_nodes, spy_on_checkpoints
from tests.samples import documents, stories

SETTINGS = list(product([False, True], repeat=3))


@pytest.fixture
def lookups(monkeypatch):
    """Capture the rows of every lookup built during the test, excluding null-term marker rows."""
    build_lookup, lookup_dfs = Lookup.of, []

    def capture_lookup(table):
        lookup = build_lookup(table)
        lookup_dfs.append(lookup.rows.filter("term IS NOT NULL"))
        return lookup

    monkeypatch.setattr(Lookup, "of", capture_lookup)
    return lookup_dfs


def with_read_counter(docs_df):
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    rows_read = docs_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return docs_df.mapInArrow(count_rows, docs_df.schema), rows_read


def test_leave_one_out_scans_documents_three_times_above_broadcast_threshold(
    spark, configure
):
    configure({BROADCAST_SETTING: 1500})
    docs_df, rows_read = with_read_counter(
        documents(spark, stories(1, ["a", "b", "c"], 40))
    )
    assert len(leave_one_out(docs_df).collect()) == 40
    assert rows_read.value == 3 * 40


def test_leave_one_out_lookup_excludes_single_occurrence_terms(spark, lookups):
    leave_one_out(
        documents(spark, [(1, "a", "both twice twice"), (2, "b", "both once")])
    )
    assert_rows(lookups[0].select("term"), [("both",), ("twice",)])


def test_leave_one_out_with_nulls_and_duplicate_ids(spark, any_size):
    rows = [
        (1, "a", "x x u"),
        (2, "a", ""),
        (None, "a", "x"),
        (3, None, "x"),
        (4, "a", None),
    ]
    rows += [(5, "b", "y"), (5, "b", "y"), (6, "b", "y z"), (6, "c", "z")]
    # Rows with a null ID are used for training but not classified. Duplicates produce one row,
    # with the true-class score summed over both. An ID in two classes produces one row for each
    # combination of class and true-class score.
    expected = [
        (1, "a", "a", log(2 / 6 / 2)),
        (2, "a", "b", log(3 / 6)),
        (5, "b", "b", log(2 / 6 * (3 / 4) ** 2)),
        (6, "b", "b", log(2 / 6 / 3)),
        (6, "b", "c", log(1 / 6 / 2)),
        (6, "c", "b", log(3 / 6 / 3)),
        (6, "c", "b", log(3 / 6 / 3)),
    ]
    assert_rows(leave_one_out(documents(spark, rows)), expected)


def test_compare_presets_shares_lookup_rows_between_denominators(spark, lookups):
    docs_df = documents(spark, [(1, "a", "x x"), (2, "b", "x x x")])
    assert compare_presets(docs_df, docs_df).count() == len(SETTINGS)
    assert [lookup_df.count() for lookup_df in lookups] == [len(SETTINGS) // 2]


def test_compare_presets_with_nulls_and_duplicate_ids(spark, any_size):
    train_rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b", "y-z"),
        (3, None, "x"),
        (4, "a", None),
    ]
    train_rows += [(i, "silent", "") for i in range(5, 9)]
    test_rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b", "y"),
        (2, "silent", ""),
        (2, "a", ""),
    ]
    test_rows += [(3, None, "x"), (4, "a", None)]
    # A class with no tokens is a candidate only with add_docs; drop_first empties every class here.
    outcomes = [(2, 0), (2, 3), (3, 1), (3, 3), (0, 4), (2, 2), (0, 4), (2, 2)]
    expected = [(*setting, 6, *outcome) for setting, outcome in zip(SETTINGS, outcomes)]
    assert_rows(
        compare_presets(documents(spark, train_rows), documents(spark, test_rows)),
        expected,
    )


def test_compare_presets_with_empty_train_or_test_set(spark):
    docs_df = documents(spark, [(1, "a", "x y")])
    empty_df = documents(spark, [])
    assert_rows(
        compare_presets(empty_df, docs_df),
        [(*setting, 1, 0, 0) for setting in SETTINGS],
    )
    assert_rows(
        compare_presets(docs_df, empty_df),
        [(*setting, 0, 0, 0) for setting in SETTINGS],
    )


def make_folds_df(spark, *folds):
    """Build a documents DataFrame with a ``fold`` column from one list of rows per fold."""
    fold_dfs = [
        documents(spark, rows).withColumn("fold", F.lit(i))
        for i, rows in enumerate(folds)
    ]
    return reduce(DataFrame.union, fold_dfs)


def test_fold_lookup_contains_only_terms_from_that_fold(spark, lookups):
    folds = [(1, "a", "all two own own")], [(2, "b", "all two")], [(3, "a", "all")]
    cross_validate(make_folds_df(spark, *folds), 3)
    expected = [(0, "all"), (1, "all"), (2, "all"), (0, "two"), (1, "two")]
    assert_rows(lookups[0].select("fold", "term"), expected)


def test_assign_folds_computes_ranks_in_single_scan(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.adaptive.enabled": False})
    docs_df = write_table(
        documents(spark, stories(1, ["a", "b"], 20)), str(tmp_path / "docs")
    )

    def count_scans(df):
        nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        return sum("parquet" in node.nodeName() for node in nodes)

    scan_counts = spy_on_checkpoints(spark, monkeypatch, count_scans)
    assert assign_folds(docs_df, 5).count() == 20
    assert scan_counts == [1]


def test_rank_broadcast_uses_id_as_only_join_key(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    folds_df = assign_folds(documents(spark, stories(1, ["a", "b"], 20)), 5)
    nodes = iter_plan_nodes(folds_df._jdf.queryExecution().executedPlan())
    assert [node.rightKeys().size() for node in nodes if "Join" in node.nodeName()] == [
        1
    ]


def test_null_ids_rank_first_and_are_excluded(spark, any_size):
    rows = [
        (None, "a", ""),
        (None, "a", ""),
        (1, "a", ""),
        (None, "b", ""),
        (2, None, ""),
    ]
    assert_rows(
        with_class_ranks(documents(spark, rows)).drop("tokens"), [(1, "a", 1, 2)]
    )


def test_cross_validation_with_nulls_and_duplicate_ids_matches_retraining(
    spark, any_size
):
    folds = [
        stories(i, ["a", "b", "c", None], 15, first_id=20 * i, focus=0.1)
        for i in range(3)
    ]
    folds[0] += [(70, "a", ["rare", "b1"])] * 2 + [
        (None, "b", ["rare"]),
        (71, "lone", []),
    ]
    folds[1] += [(70, "c", ["rare", "rare"])]
    folds.append([])
    expected = []
    for fold, rows in enumerate(folds):
        counts = Counts(
            row for other_fold in folds if other_fold is not rows for row in other_fold
        )
        predictions = {
            (i, label): winner(counts.scores(tokens))
            for i, label, tokens in rows
            if label
        }
        for label in ("a", "b", "c", "lone"):
            class_preds = [
                pred for (_, actual), pred in predictions.items() if actual == label
            ]
            n_predicted = list(predictions.values()).count(label)
            expected.append(
                (fold, label, len(class_preds), n_predicted, class_preds.count(label))
            )
    assert_rows(cross_validate(make_folds_df(spark, *folds), len(folds)), expected)
