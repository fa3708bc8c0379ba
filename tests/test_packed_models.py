"""Tests for saving packed models and reusing them across scoring runs."""

import shutil

import pytest
from pyspark.sql import functions as F

from termtally import (
    COMPAT,
    ModelError,
    OutputError,
    classify,
    load_scorer,
    predict,
    save_model,
    save_scorer,
    scorer_for,
    train,
)
from termtally.jobs.classification import classify_documents, open_model, pack_model
from termtally.operators import formulas, lookup, scoring
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.scoring import Scorer
from termtally.streaming.classification import predictions, stream_classify
from tests.comparing import assert_rows
from tests.plans import has_column, iter_plan_nodes
from tests.samples import (
    EDGE_CASE_LABELS,
    day_to_timestamp,
    documents,
    stories,
    table,
    write_rows,
)
from tests.test_scoring import expected_predictions

TRAINING = stories(1, [*EDGE_CASE_LABELS, ""], 120)
TEST = stories(2, EDGE_CASE_LABELS, 40)
FORMULAS = {
    "compat": lambda docs: formulas.multinomial(train(docs, COMPAT)),
    "bernoulli": lambda docs: formulas.bernoulli(docs, min_docs=2),
    "side_by_side": lambda docs: formulas.multinomial(
        train(docs.withColumn("half", F.col("doc_id") % 2), by=["half"])
    ),
}


def tokens_to_content(tokens):
    return "".join(f"{token}\n" for token in tokens)


def forbid_packing(monkeypatch):
    monkeypatch.setattr(
        scoring, "pack_weights", lambda _: pytest.fail("the model was repacked")
    )


def check_weight_scans_shuffled(plan, is_shuffled=False):
    """Yield whether each scan of the packed weights is shuffled before its first join."""
    if plan.nodeName().startswith("Scan") and has_column(plan, "packed"):
        yield is_shuffled
    is_shuffled = (
        plan.nodeName() == "Exchange" or is_shuffled and "Join" not in plan.nodeName()
    )
    for i in range(plan.children().size()):
        yield from check_weight_scans_shuffled(plan.children().apply(i), is_shuffled)


@pytest.mark.parametrize("formula", FORMULAS)
def test_scorer_round_trip_preserves_predictions(spark, tmp_path, formula):
    scorer = Scorer(FORMULAS[formula](documents(spark, TRAINING)))
    test_df = documents(spark, TEST)
    save_scorer(scorer, str(tmp_path))
    assert_rows(
        classify(test_df, load_scorer(spark, str(tmp_path))),
        classify(test_df, scorer).collect(),
    )


def test_copied_scorer_loads_in_new_session_with_different_budget(
    spark, any_size, tmp_path
):
    save_scorer(
        scorer_for(train(documents(spark, TRAINING))), str(tmp_path / "model é%20")
    )
    copy_path = shutil.copytree(tmp_path / "model é%20", tmp_path / "it's a copy")
    new_session = spark.newSession()
    new_session.conf.set(BROADCAST_SETTING, "3000")
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    result_df = classify(
        documents(new_session, TEST), load_scorer(new_session, str(copy_path))
    )
    assert_rows(result_df, expected_predictions(TRAINING, TEST))
    assert not spark.catalog.listTables()


def test_second_prediction_does_not_repack_model(spark, monkeypatch):
    model = train(documents(spark, TRAINING))
    predict(documents(spark, TRAINING), model)
    forbid_packing(monkeypatch)
    assert_rows(
        predict(documents(spark, TEST), model), expected_predictions(TRAINING, TEST)
    )


def test_batch_and_streaming_jobs_do_not_repack_or_shuffle_packed_model(
    spark, tmp_path, configure, monkeypatch
):
    counts_path, packed_path, stream_path = (
        str(tmp_path / name) for name in ("counts", "packed", "stream")
    )
    save_model(train(documents(spark, TRAINING)), counts_path)
    pack_model(spark, counts_path, packed_path)
    forbid_packing(monkeypatch)
    settings = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 11}
    configure({BROADCAST_SETTING: 1000, **settings})
    original_materialize = lookup.materialize
    plans = []

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_materialize(df)

    monkeypatch.setattr(lookup, "materialize", spy_materialize)
    expected = [
        (i, *prediction) for i, _, *prediction in expected_predictions(TRAINING, TEST)
    ]
    rows = [
        (i, None, None, day_to_timestamp(0), tokens_to_content(tokens))
        for i, _, tokens in TEST
    ]
    result_df = classify_documents(
        spark, packed_path, table(spark, "incoming_docs", rows), f"{packed_path}-out"
    )
    assert_rows(result_df, expected)

    scorer = load_scorer(spark, packed_path)
    for batch_id, batch in enumerate([rows[:25], rows[25:]]):
        write_rows(tmp_path / f"inbox/{batch_id}.parquet", "incoming_docs", batch)
        stream_classify(
            spark, scorer, str(tmp_path / "inbox"), stream_path
        ).awaitTermination()
    assert_rows(predictions(spark, stream_path).read().drop("feed"), expected)

    assert any(
        node.nodeName() == "ShuffledHashJoin"
        for plan in plans
        for node in iter_plan_nodes(plan)
    )
    assert not any(
        is_shuffled
        for plan in plans
        for is_shuffled in check_weight_scans_shuffled(plan)
    )


def test_packed_model_cannot_be_overwritten_or_opened_as_count_model(spark, tmp_path):
    scorer = scorer_for(train(documents(spark, [])))
    save_scorer(scorer, str(tmp_path))
    loaded_scorer = load_scorer(spark, str(tmp_path))
    assert_rows(
        classify(documents(spark, [(1, "a", "x")]), loaded_scorer),
        [(1, "a", None, None)],
    )
    with pytest.raises(OutputError, match="already exists"):
        save_scorer(scorer, str(tmp_path))
    with pytest.raises(ModelError, match="has no counts"):
        open_model(spark, str(tmp_path))
    with pytest.raises(ModelError, match="no finished packed model"):
        load_scorer(spark, str(tmp_path / "elsewhere"))
