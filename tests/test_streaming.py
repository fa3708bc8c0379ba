"""Tests for streaming jobs with duplicates, late data, restarts and crashes between writes."""

import itertools
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termtally import scorer_for, train, with_tokens
from termtally.jobs.classification import open_model
from termtally.operators.counting import add_tallies
from termtally.operators.explanation import Vocabulary
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.lookup import Lookup
from termtally.operators.reuse import create_literal_table
from termtally.sources import outputs, storage
from termtally.streaming import classification, ledger, monitoring, training
from termtally.streaming.arrivals import TriggerConfig
from tests.comparing import assert_rows
from tests.plans import sum_scan_metric
from tests.samples import (
    BASE_DOCS,
    CHANGE_BATCHES,
    EDITED_DOCS,
    day_to_timestamp,
    documents,
    table,
    write_rows,
)


class Inbox:
    """A streaming source directory to which tests atomically add one file at a time."""

    def __init__(self, parent, name):
        self._folder = parent / name
        self._name = name
        self._numbers = itertools.count()
        self._folder.mkdir()
        self.path = str(self._folder)

    def deliver(self, rows):
        staging_path = self._folder / ".arriving"
        write_rows(staging_path, self._name, rows)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def model(spark):
    return train(documents(spark, [(1, "A", "a a"), (2, "B", "b b")]))


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a stream, crashing and restarting it once before and once after each write commits."""
    mark_finished = outputs.mark_finished

    def run(start_query):
        attempts = itertools.count()

        def crash(spark, entry):
            if next(attempts) % 2:
                mark_finished(spark, entry)
            raise InterruptedError("simulated crash")

        with monkeypatch.context() as patch:
            patch.setattr(outputs, "mark_finished", crash)
            while True:
                try:
                    return start_query().awaitTermination()
                except (StreamingQueryException, InterruptedError) as error:
                    assert "simulated crash" in str(error)

    return run


def test_ledger_compacts_and_ignores_replayed_batches(spark, tmp_path):
    schema = "key string, n bigint"
    sum_ledger = ledger.Ledger(spark, str(tmp_path), schema, add_tallies, fan_in=3)
    assert_rows(sum_ledger.read(), [])
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        sum_ledger.record(
            batch_id,
            create_literal_table(spark, [("a", 1), ("b", (-1) ** batch_id)], schema),
        )
    assert_rows(sum_ledger.read(), [("a", 6)])
    assert_rows(sum_ledger.read(before=3), [("a", 3), ("b", 1)])
    assert len({path.split("/")[-4] for path in sum_ledger.read().inputFiles()}) == 2


def test_append_only_ledger_compacts_without_listing_root(spark, tmp_path, monkeypatch):
    listed_paths = []
    names_from_last = storage.names_from_last
    monkeypatch.setattr(
        storage,
        "names_from_last",
        lambda *args: listed_paths.append(args[1]) or names_from_last(*args),
    )
    row_ledger = ledger.Ledger(spark, str(tmp_path), "id bigint", fan_in=2)
    for batch_id in range(ledger.INITIAL_BATCH_ID, 9):
        row_ledger.record(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
        assert row_ledger.next_batch() == batch_id + 1
    assert_rows(row_ledger.read(), [(n,) for n in range(-1, 9)])
    assert len({path.split("/")[-4] for path in row_ledger.read().inputFiles()}) == 3
    assert listed_paths and str(tmp_path) not in listed_paths


def test_small_batch_lookup_prunes_buckets(spark, tmp_path):
    def make_ids(*values):
        return create_literal_table(
            spark, [(value,) for value in values], "doc_id bigint"
        )

    id_ledger = ledger.BucketedLedger(
        spark, str(tmp_path), "doc_id bigint", rows_per_bucket=1000
    )
    id_ledger.record(0, spark.range(50_000).toDF("doc_id"))
    id_ledger.record(1, make_ids())
    id_ledger.record(2, make_ids(60_000))
    assert_rows(
        id_ledger.fetch(make_ids(7, 30_000, 60_000, 99_999), 3),
        [(7,), (30_000,), (60_000,)],
    )
    assert_rows(id_ledger.fetch(make_ids(60_000), before=2), [])
    assert id_ledger.near(make_ids(7, 30_000), before=3).count() < 5000
    assert not id_ledger.near(make_ids(99_999), before=3).inputFiles()


def test_scattered_lookup_avoids_per_bucket_exists_calls(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    bucket_options = {"rows_per_bucket": 200, "max_named_buckets": 4}
    id_ledger = ledger.BucketedLedger(
        spark, str(tmp_path), "doc_id bigint", **bucket_options
    )
    is_stored = "doc_id NOT BETWEEN 5000 AND 15000"
    id_ledger.record(0, spark.range(30_000).toDF("doc_id").filter(is_stored))
    exists, checked_paths = ledger.storage.exists, []
    monkeypatch.setattr(
        ledger.storage,
        "exists",
        lambda *args: checked_paths.append(args[1]) or exists(*args),
    )

    scattered_ids = spark.range(0, 30_000, 1000).toDF("doc_id")
    assert_rows(
        id_ledger.fetch(scattered_ids, 1), scattered_ids.filter(is_stored).collect()
    )
    assert (
        4 < sum_scan_metric(id_ledger.near(scattered_ids, before=1), "numFiles") <= 30
    )

    for first_id in range(5200, 9000, 1024):
        missing_ids = spark.range(first_id, first_id + 1024, 256).toDF("doc_id")
        assert id_ledger.fetch(missing_ids, before=1).isEmpty()
    assert not [path for path in checked_paths if "bucket=" in path]


def test_stream_spreads_skewed_unseen_term_across_partitions(
    spark, model, tmp_path, folder, configure, monkeypatch
):
    configure({BROADCAST_SETTING: 0, "spark.sql.adaptive.enabled": False})
    original_fetch, sizes = Lookup._fetch, []

    def spy_fetch(*args):
        df = original_fetch(*args)
        sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).sum("repeats").collect()
        )
        return df

    monkeypatch.setattr(Lookup, "_fetch", spy_fetch)
    inbox = Inbox(tmp_path, "incoming_docs")
    inbox.deliver(
        [(i, "f", None, day_to_timestamp(0), "unheard\n" * 19) for i in range(400)]
    )
    classification.stream_classify(
        spark, scorer_for(model), inbox.path, folder
    ).awaitTermination()
    assert classification.predictions(spark, folder).read().count() == 400
    assert sum(sizes) == 8000 and max(sizes) <= 2400


def test_streaming_counts_match_batch_counts(
    spark, any_size, tmp_path, folder, run_with_crashes
):
    inbox = Inbox(tmp_path, "train_docs")
    inbox.deliver(BASE_DOCS[:2])
    inbox.deliver([*BASE_DOCS[2:], (9, None, "unlabelled")])
    trigger = TriggerConfig(max_files=1)
    run_with_crashes(
        lambda: training.stream_train_counts(spark, inbox.path, folder, pace=trigger)
    )
    expected = train(with_tokens(table(spark, "train_docs", BASE_DOCS)))
    assert_rows(
        open_model(spark, folder).model.to_tally(), expected.to_tally().collect()
    )


def test_incremental_updates_match_retraining(
    spark, any_size, tmp_path, folder, run_with_crashes
):
    inbox = Inbox(tmp_path, "train_changes")
    base_df = table(spark, "train_docs", BASE_DOCS)

    def start_query():
        return training.stream_model_upkeep(spark, base_df, inbox.path, folder)

    inbox.deliver(CHANGE_BATCHES[0])
    start_query().awaitTermination()
    inbox.deliver(CHANGE_BATCHES[1] + CHANGE_BATCHES[0])
    run_with_crashes(start_query)
    expected = train(with_tokens(table(spark, "train_docs", EDITED_DOCS)))
    assert_rows(
        training.load_live_model(spark, folder).to_tally(),
        expected.to_tally().collect(),
    )
    assert_rows(
        training.open_quarantined_changes_ledger(spark, folder)
        .read()
        .select("change_id"),
        [(14,)],
    )


def test_one_prediction_per_story(
    spark, any_size, model, tmp_path, folder, run_with_crashes
):
    inbox = Inbox(tmp_path, "incoming_docs")
    scorer = scorer_for(model)
    first = (1, "f", None, day_to_timestamp(0), "a")
    second = (2, None, day_to_timestamp(-900), day_to_timestamp(20), "b")
    for batch in ([first, first], [second, first], [second]):
        inbox.deliver(batch)
        run_with_crashes(
            lambda: classification.stream_classify(spark, scorer, inbox.path, folder)
        )
    predictions = classification.predictions(spark, folder).read().drop("score")
    assert_rows(predictions, [(1, "f", "A"), (2, None, "B")])


def test_class_volumes_exclude_late_and_undated_stories(
    spark, any_size, model, tmp_path, folder
):
    inbox = Inbox(tmp_path, "incoming_docs")
    scorer = scorer_for(model)
    inbox.deliver(
        [
            (1, "f", day_to_timestamp(20), day_to_timestamp(20), "a"),
            (2, "f", None, day_to_timestamp(20), "a"),
        ]
        * 2
    )
    trigger = TriggerConfig("100 milliseconds")
    query = monitoring.stream_class_volumes(
        spark, scorer, inbox.path, folder, pace=trigger
    )
    try:
        query.processAllAvailable()
        inbox.deliver(
            [
                (3, "f", day_to_timestamp(0), day_to_timestamp(1), "b"),
                (4, "f", day_to_timestamp(0), day_to_timestamp(1.00001), "b"),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    volumes = monitoring.open_class_volume_ledger(spark, folder).read()
    assert_rows(volumes, [(date(2024, 3, 21), "A", 1), (date(2024, 3, 1), "B", 1)])
    quarantined_df = monitoring.open_quarantined_stories_ledger(spark, folder).read()
    assert_rows(
        quarantined_df.select("doc_id", "reason"), [(2, "undated"), (4, "late")]
    )


def test_late_story_updates_its_event_time_windows(
    spark, any_size, model, tmp_path, folder
):
    inbox = Inbox(tmp_path, "incoming_docs")
    vocabulary = Vocabulary.of_model(model)
    for batch in (
        [(1, None, day_to_timestamp(2), day_to_timestamp(2), "a\nnew")],
        [(2, "unknown", day_to_timestamp(1.99), day_to_timestamp(25), None)],
    ):
        inbox.deliver(batch * 2)
        query = monitoring.stream_vocabulary_drift(
            spark, vocabulary, inbox.path, folder, 2
        )
        query.awaitTermination()
    assert_rows(
        monitoring.read_vocabulary_drift(spark, folder),
        [
            ("unknown", date(2024, 3, 1), 1, 0, 0, None),
            ("unknown", date(2024, 3, 2), 2, 2, 1, 0.5),
            ("unknown", date(2024, 3, 3), 1, 2, 1, 0.5),
        ],
    )


def test_reviews_update_and_retract_confusion_counts(
    spark, any_size, model, tmp_path, folder, run_with_crashes
):
    stories = Inbox(tmp_path, "incoming_docs")
    reviews = Inbox(tmp_path, "doc_reviews")
    scorer = scorer_for(model)
    confusion_ledger = classification.open_confusion_ledger(spark, folder)

    def start_query():
        source_paths = stories.path, reviews.path
        return classification.stream_review_confusion(
            spark, scorer, *source_paths, folder
        )

    stories.deliver(
        [
            (1, "f", None, day_to_timestamp(0), "a"),
            (2, "f", None, day_to_timestamp(0), "a"),
        ]
    )
    reviews.deliver(
        [
            (1, 1, "A", day_to_timestamp(1)),
            (2, 2, "A", day_to_timestamp(1)),
            (3, 3, "B", day_to_timestamp(1)),
        ]
    )
    start_query().awaitTermination()
    assert_rows(confusion_ledger.read(), [("A", "A", 2)])

    stories.deliver(
        [
            (3, "f", None, day_to_timestamp(2), "b"),
            (1, "f", None, day_to_timestamp(0), "a"),
        ]
    )
    reviews.deliver(
        [
            (4, 1, "B", day_to_timestamp(1)),
            (5, 2, None, day_to_timestamp(2)),
            (6, 3, "A", day_to_timestamp(0)),
        ]
    )
    run_with_crashes(start_query)
    assert_rows(confusion_ledger.read(), [("B", "A", 1), ("B", "B", 1)])
