"""Tests that pruning class tiles gives the same predictions as scoring every class."""

import random

import pytest
from pyspark.sql import functions as F

from termtally import COMPAT, ModelError, classify, scorer_for, train
from termtally.operators import formulas, packing, pruning
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.lookup import Lookup
from termtally.operators.pruning import TilePruner
from termtally.operators.scoring import Scorer
from tests.comparing import assert_rows
from tests.plans import get_partition_sizes
from tests.samples import EDGE_CASE_LABELS, documents, stories
from tests.test_scoring import expected_predictions


def make_topical_stories(seed, labels):
    """Generate one document per label, drawing about half its tokens from a shared vocabulary."""
    rng = random.Random(seed)

    def sample_token(label):
        return (
            f"{label}-{rng.randrange(8)}"
            if rng.random() < 0.5
            else f"w{rng.randrange(30)}"
        )

    return [
        (i, label, [sample_token(label) for _ in range(30)])
        for i, label in enumerate(labels)
    ]


def test_pruning_many_classes_matches_full_scoring_with_fewer_tiles(spark):
    labels = [f"topic{n}" for n in range(1000)]
    scorer = scorer_for(train(documents(spark, make_topical_stories(1, labels * 4))))
    test_df = documents(spark, make_topical_stories(2, labels[::4]))
    result_df = TilePruner(scorer).classify(test_df)
    assert_rows(result_df.drop("n_tiles"), classify(test_df, scorer).collect())
    assert (
        scorer.packed.tiling.n_tiles == 16
        and result_df.agg(F.avg("n_tiles")).first()[0] < 2
    )


def test_handles_cross_tile_ties_duplicates_and_documents_without_known_terms(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_LANES", 2)
    train_docs = stories(1, EDGE_CASE_LABELS, 90)
    train_docs += [
        (500 + i, "zz twin", text) for i, label, text in train_docs if label == "ASKEV"
    ]
    test_docs = [
        *stories(2, EDGE_CASE_LABELS, 40),
        (98, None, []),
        (99, None, ["unheard"] * 50),
    ]
    pruner = TilePruner(scorer_for(train(documents(spark, train_docs))))
    result_df = pruner.classify(documents(spark, test_docs + test_docs[:5]))
    assert_rows(result_df.drop("n_tiles"), expected_predictions(train_docs, test_docs))


def test_pruner_handles_single_tile_and_rejects_shared_vocabulary(spark):
    docs = documents(spark, stories(1, ["a", "b"], 20))
    model = train(docs, COMPAT)
    expected = [(*row, 1) for row in classify(docs, scorer_for(model)).collect()]
    assert_rows(TilePruner(scorer_for(model)).classify(docs), expected)
    with pytest.raises(ModelError, match="scores every token"):
        TilePruner(Scorer(formulas.build_shared_vocabulary_weights(model)))


def test_large_partition_aggregation_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_LANES", 2)
    monkeypatch.setattr(pruning, "TOKENS_PER_BUCKET", 500, raising=False)
    pruner = TilePruner(
        scorer_for(train(documents(spark, make_topical_stories(1, "abc"))))
    )
    original_total, partition_sizes = Lookup.total, []

    def spy_total(lookup, tokens, *args):
        partition_sizes.extend(
            get_partition_sizes(tokens.select("doc_id", "term").distinct())
        )
        return original_total(lookup, tokens, *args)

    monkeypatch.setattr(Lookup, "total", spy_total)
    assert (
        pruner.classify(
            documents(spark, make_topical_stories(2, "abc" * 100)).coalesce(1)
        ).count()
        == 300
    )
    assert max(partition_sizes) <= 1000


def test_broadcast_term_absent_from_tile_is_not_treated_as_miss(
    spark, configure, monkeypatch
):
    configure({BROADCAST_SETTING: 1000})
    lookup_df = spark.range(50).selectExpr(
        "id % 2 AS tile", "'t' || id AS term", "pow(2, id) AS heat"
    )
    term_expr = "explode(array('t49', 't48', 't0')) AS term"
    tokens = spark.range(20).selectExpr("id AS doc_id", "id % 2 AS tile", term_expr)
    original_fetch = Lookup._fetch
    missed_terms = set()

    def spy_fetch(lookup, misses, on):
        missed_terms.update(row.term for row in misses.collect())
        return original_fetch(lookup, misses, on)

    monkeypatch.setattr(Lookup, "_fetch", spy_fetch)
    totals = Lookup.of(lookup_df).total(
        tokens, ["tile", "term"], ["doc_id", "tile"], {"total": "heat"}
    )
    expected = (
        tokens.join(lookup_df, ["tile", "term"]).groupBy("doc_id", "tile").sum("heat")
    )
    assert sorted(totals.collect()) == sorted(expected.collect())
    assert missed_terms == {"t0"}
