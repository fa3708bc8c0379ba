"""Classify incoming stories and compare the predictions with editors' labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtally.operators.corpus import with_tokens
from termtally.operators.counting import add_tallies
from termtally.operators.prediction import classify
from termtally.operators.reuse import materialize
from termtally.operators.scoring import Scorer
from termtally.sources.tables import SCHEMAS
from termtally.streaming.arrivals import (
    TriggerConfig,
    arriving,
    start,
    start_deduplicated_stream,
)
from termtally.streaming.ledger import BucketedLedger, Ledger

STORY_STATE_SCHEMA = (
    "doc_id bigint, predicted string, "
    "review struct<reviewed_at: timestamp, review_id: bigint, label: string>"
)


def predictions(spark: SparkSession, folder: str) -> Ledger:
    """Open the predictions ledger that ``stream_classify`` appends to."""
    schema = "doc_id bigint, feed string, predicted string, score double"
    return Ledger(spark, f"{folder}/predictions", schema)


def stream_classify(
    spark: SparkSession,
    scorer: Scorer,
    inbox: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append exactly one prediction per story, using a pretrained model."""
    ledger = predictions(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stories = with_tokens(batch.select("doc_id", "feed", "content"))
        ledger.record(batch_id, classify(stories, scorer))

    return start_deduplicated_stream(spark, inbox, folder, process_batch, pace)


def open_confusion_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Open the ledger of confusion matrix counts maintained by ``stream_review_confusion``."""
    schema = "actual string, predicted string, n bigint"
    return Ledger(spark, f"{folder}/confusion", schema, add_tallies)


def _build_story_states(events: DataFrame) -> DataFrame:
    """Return each story's prediction and latest review, where available."""
    return events.groupBy("doc_id").agg(
        F.min("predicted").alias("predicted"), F.max("review").alias("review")
    )


def _to_confusion_deltas(states: DataFrame, sign: int) -> DataFrame:
    delta = F.lit(sign).cast("bigint").alias("n")
    return states.select(
        F.col("review.label").alias("actual"), "predicted", delta
    ).dropna()


def stream_review_confusion(
    spark: SparkSession,
    scorer: Scorer,
    story_inbox: str,
    review_inbox: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain a confusion matrix of predictions against each story's latest review.

    A story and its review may arrive in either order. For each story affected by a batch, its
    previous cell is decremented and its new cell is incremented. Only the buckets for those
    stories are read.
    """
    confusion = open_confusion_ledger(spark, folder)
    states = BucketedLedger(
        spark, f"{folder}/stories", STORY_STATE_SCHEMA, _build_story_states
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stories = batch.filter(F.col("review").isNull()).drop("review")
        reviews = batch.dropna(subset=["review"]).drop("content")
        events = classify(with_tokens(stories), scorer).unionByName(reviews, True)
        updates = materialize(_build_story_states(events))
        states.record(batch_id, updates)
        old_states = states.fetch(updates, before=batch_id)
        new_states = _build_story_states(old_states.unionByName(updates))
        confusion.record(
            batch_id,
            add_tallies(
                _to_confusion_deltas(old_states, -1),
                _to_confusion_deltas(new_states, 1),
            ),
        )

    review = F.struct("reviewed_at", "review_id", "label").alias("review")
    stories = arriving(spark, story_inbox, SCHEMAS["incoming_docs"], pace)
    reviews = arriving(spark, review_inbox, SCHEMAS["doc_reviews"], pace)
    events = stories.select("doc_id", "content").unionByName(
        reviews.select("doc_id", review), True
    )
    return start(events, folder, process_batch, pace)
