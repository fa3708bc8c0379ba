"""Tests for retraining on editor reviews and for novelty detection. All stories are synthetic."""

import json
import random

import pytest

from termtally import load_model, save_model, train, with_tokens
from termtally.jobs import retraining
from termtally.jobs.classification import detect_novel_stories
from termtally.operators import novelty
from tests.brute_force import Counts
from tests.comparing import assert_rows
from tests.samples import day_to_timestamp, documents, stories, table

TRAINING = [(1, "a", "x\nx"), (2, "b", "y\ny"), (3, None, "z")]
TEST = [
    (3, "a", "leaked"),
    (10, "a", "x"),
    (11, "b", "fresh"),
    (12, "other", "x"),
    (13, None, "x"),
]
STORIES = [
    (i, "feed", None, day_to_timestamp(0), "fresh\nfresh") for i in (1, 1, 2, 3, 4)
]
HELPFUL_REVIEWS = [
    (1, 1, "a", day_to_timestamp(1)),
    (2, 1, "b", day_to_timestamp(1)),
    (3, 2, "other", day_to_timestamp(1)),
    (4, 99, "b", day_to_timestamp(1)),
]


@pytest.fixture
def retrain(spark, tmp_path):
    train_df = table(spark, "train_docs", TRAINING)
    save_model(train(with_tokens(train_df)), str(tmp_path))

    def run(reviews):
        incoming_dfs = table(spark, "incoming_docs", STORIES), table(
            spark, "doc_reviews", reviews
        )
        test_df = table(spark, "test_docs", TEST)
        return retraining.retrain_from_reviews(
            spark, str(tmp_path), train_df, *incoming_dfs, test_df
        )

    return run


def doc_counts(spark, model_dir):
    return dict(
        load_model(spark, str(model_dir))
        .class_stats.select("label", "n_docs")
        .collect()
    )


def test_better_model_is_promoted_and_rerun_does_not_double_count(
    spark, tmp_path, retrain
):
    assert_rows(
        retrain(HELPFUL_REVIEWS),
        [("a", 0, 1, 1, 1, True, 1), ("b", 1, 1, 0, 1, True, 2)],
    )
    assert_rows(
        retrain(HELPFUL_REVIEWS),
        [("a", 0, 1, 1, 1, False, 1), ("b", 1, 1, 1, 1, False, 2)],
    )
    assert doc_counts(spark, tmp_path / "trials/v000002/model") == {"a": 1, "b": 2}
    assert doc_counts(spark, tmp_path) == {"a": 1, "b": 2}
    assert (tmp_path / "v000001/term_counts").exists() and not (
        tmp_path / "v000003"
    ).exists()
    decision = json.loads((tmp_path / "trials/v000001/decision.json").read_text())
    assert (
        decision.items()
        >= {"compared_with": "v000001", "promoted": True, "n_test": 2}.items()
    )


def test_model_without_improvement_is_not_promoted(spark, tmp_path, retrain):
    reviews_with_retraction = [
        *HELPFUL_REVIEWS,
        (5, 1, None, day_to_timestamp(2)),
        (6, 3, "a", day_to_timestamp(2)),
    ]
    assert_rows(
        retrain(reviews_with_retraction),
        [("a", 1, 1, 1, 1, False, 1), ("b", 0, 1, 0, 0, False, 1)],
    )
    assert doc_counts(spark, tmp_path) == {"a": 1, "b": 1}


def test_failure_before_promotion_keeps_current_model(
    spark, tmp_path, retrain, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraining, "adopt_model", interrupt)
        retrain(HELPFUL_REVIEWS)
    assert doc_counts(spark, tmp_path) == {"a": 1, "b": 1}
    retrain(HELPFUL_REVIEWS)
    assert doc_counts(spark, tmp_path) == {"a": 1, "b": 2}


@pytest.mark.parametrize("band", [10_000, 10**9])
def test_novelty_p_values_match_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr(novelty, "MICROS_PER_BAND", band)
    training = stories(1, ["a", "b", "c"], 60)
    held_out = stories(2, ["a", "b", "new", None], 60)
    query_docs = [*stories(3, ["a", "new"], 30, first_id=100), *held_out[:10]]
    counts = Counts(training)

    def score_fit(tokens):
        priors = counts.scores([])
        means = [
            (s - priors[label]) / len(tokens)
            for label, s in counts.scores(tokens).items()
        ]
        return max(means) - sum(means) / len(means)

    calibration = [
        round(score_fit(text), 6)
        for _, label, text in held_out
        if text and label in ("a", "b")
    ]

    def compute_expected(tokens):
        p_value = (1 + sum(s <= round(score_fit(tokens), 6) for s in calibration)) / (
            1 + len(calibration)
        )
        return score_fit(tokens), p_value, p_value <= 0.2

    model = train(documents(spark, training))
    result_df = novelty.detect_novelty(
        documents(spark, query_docs), model, documents(spark, held_out), 0.2
    )
    assert_rows(
        result_df,
        [
            (i, *(compute_expected(t) if t else (None, None, False)))
            for i, _, t in query_docs
        ],
    )


def test_novel_stories_are_written_with_original_content(spark, tmp_path):
    rng = random.Random(1)

    def generate_docs(first_id, labels):
        for i, label in enumerate(labels, first_id):
            stems = rng.choices(["common", label], k=40)
            yield i, label, "".join(f"{stem}{rng.randrange(9)}\r\n" for stem in stems)

    train_df = table(spark, "train_docs", list(generate_docs(0, "abc" * 30)))
    test_df = table(spark, "test_docs", list(generate_docs(100, "abc" * 70)))
    incoming = list(generate_docs(0, "abc" * 100 + "z" * 20))
    sources = train_df, test_df, table(spark, "test_docs", incoming + incoming[-3:])
    result_df = detect_novel_stories(
        spark, train(with_tokens(train_df)), *sources, str(tmp_path)
    )
    novel_ids = {row.doc_id for row in result_df.filter("novel").collect()}
    assert novel_ids >= set(range(300, 320)) and len(novel_ids) <= 20 + 0.1 * 300
    written_df = spark.read.parquet(f"{tmp_path}/v000001/novel").select(
        "doc_id", "content"
    )
    assert_rows(
        written_df, [(i, content) for i, _, content in incoming if i in novel_ids]
    )
