"""Tests for applying incremental, duplicate and out-of-order change batches."""

import pytest

from termtally import COMPAT, DOCUMENTED, load_model, train, with_tokens
from termtally.jobs import maintenance
from termtally.jobs.training import train_model
from termtally.operators.changes import apply_changes
from termtally.operators.joins import BROADCAST_SETTING
from termtally.sources import outputs
from termtally.sources.corpus import read_documents
from tests.comparing import assert_rows
from tests.plans import count_shuffled_rows
from tests.samples import BASE_DOCS, CHANGE_BATCHES, EDITED_DOCS, table


def test_stored_training_set_reflects_latest_changes(spark, any_size, tmp_path):
    maintenance.store_training_set(
        spark, table(spark, "train_docs", BASE_DOCS), str(tmp_path)
    )
    for batch in [*CHANGE_BATCHES, CHANGE_BATCHES[0]]:
        changes = table(spark, "train_changes", batch)
        docs = maintenance.apply_train_changes(spark, str(tmp_path), changes)
    latest_change_ids = {1: 11, 3: 22, 4: None, 5: 23, 6: 24}
    assert_rows(docs, [(*doc, latest_change_ids[doc[0]]) for doc in EDITED_DOCS])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/v000002/quarantine").select("op"), [("PUT",)]
    )


@pytest.mark.parametrize(
    "preset, classes", [(DOCUMENTED, None), (COMPAT, ["a", "b", "gone"])]
)
def test_updated_model_matches_retrained_model(
    spark, any_size, tmp_path, preset, classes
):
    base_df = table(spark, "train_docs", BASE_DOCS)
    train_model(spark, base_df, str(tmp_path), classes, preset)
    for batch in [*CHANGE_BATCHES, CHANGE_BATCHES[0]]:
        changes = table(spark, "train_changes", batch)
        updated = maintenance.update_model(spark, str(tmp_path), base_df, changes)
    filtered_docs = [doc for doc in EDITED_DOCS if classes is None or doc[1] in classes]
    retrained = train(with_tokens(table(spark, "train_docs", filtered_docs)), preset)
    assert_rows(updated.term_counts, retrained.term_counts.collect())
    assert_rows(updated.class_stats, retrained.class_stats.collect())


def test_changes_over_broadcast_budget_avoid_shuffling_most_documents(spark, configure):
    configure({BROADCAST_SETTING: 15_000, "spark.sql.adaptive.enabled": False})
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS label", "string(id) AS content"
    )
    changes = docs.filter("doc_id % 20 = 0").selectExpr(
        "*", "'delete' AS op", "doc_id AS change_id"
    )
    updated_df = apply_changes(docs.checkpoint(), changes)
    assert 1000 <= count_shuffled_rows(updated_df, "content") <= 1250
    assert updated_df.filter("doc_id % 20 > 0").count() == updated_df.count() == 19_000


def test_interrupted_update_preserves_previous_state(spark, tmp_path, monkeypatch):
    base_df = table(spark, "train_docs", BASE_DOCS)
    changes = table(spark, "train_changes", CHANGE_BATCHES[0])
    store_path = str(tmp_path / "store")
    model_path = str(tmp_path / "model")
    maintenance.store_training_set(spark, base_df, store_path)
    original_model = train_model(spark, base_df, model_path)

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(outputs, "mark_finished", raise_interrupted)
    with pytest.raises(InterruptedError):
        maintenance.apply_train_changes(spark, store_path, changes)
    with pytest.raises(InterruptedError):
        maintenance.update_model(spark, model_path, base_df, changes)
    assert_rows(read_documents(spark, f"{store_path}/current/documents"), BASE_DOCS)
    assert_rows(
        load_model(spark, model_path).term_counts, original_model.term_counts.collect()
    )
