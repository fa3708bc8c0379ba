"""Streaming metrics for incoming stories: class volumes and vocabulary drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtally.functions.dates import utc_date
from termtally.operators.corpus import with_tokens, deduplicate_docs
from termtally.operators.explanation import Vocabulary
from termtally.operators.prediction import classify
from termtally.operators.scoring import Scorer
from termtally.streaming.arrivals import TriggerConfig, start_deduplicated_stream
from termtally.streaming.ledger import Ledger

UNKNOWN_FEED = "unknown"
MICROS_PER_HOUR = 3_600_000_000
DRIFT_SUM_COLUMNS = ("n_docs", "n_tokens", "n_unseen")


def _sum_volumes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("published_on", "predicted").agg(
        F.sum("n_docs").alias("n_docs")
    )


def open_class_volume_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Open the ledger of story counts per publication day and predicted class."""
    schema = "published_on date, predicted string, n_docs bigint"
    return Ledger(spark, f"{folder}/volumes", schema, _sum_volumes)


def open_quarantined_stories_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Open the ledger of stories excluded from counts; ``reason`` is ``undated`` or ``late``."""
    schema = (
        "doc_id bigint, feed string, published_at timestamp, received_at timestamp, "
        "content string, reason string"
    )
    return Ledger(spark, f"{folder}/set_aside", schema)


def stream_class_volumes(
    spark: SparkSession,
    scorer: Scorer,
    inbox: str,
    folder: str,
    max_delay_hours: int = 24,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Count stories per UTC publication day and predicted class.

    Lateness is computed from each story's ``published_at`` and ``received_at``. A watermark would
    derive it from previously seen stories, making the counts depend on batch boundaries.
    """
    volumes = open_class_volume_ledger(spark, folder)
    quarantine = open_quarantined_stories_ledger(spark, folder)
    delay = F.unix_micros("received_at") - F.unix_micros("published_at")
    is_late = delay > max_delay_hours * MICROS_PER_HOUR
    reason = F.when(delay.isNull(), "undated").when(is_late, "late")
    published_on = utc_date(F.col("published_at")).alias("published_on")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("reason", reason)
        quarantine.record(batch_id, deduplicate_docs(batch.dropna(subset=["reason"])))
        valid_stories = batch.filter(F.col("reason").isNull()).select(
            "doc_id", published_on, "content"
        )
        classified = classify(with_tokens(valid_stories), scorer).withColumn(
            "n_docs", F.lit(1)
        )
        volumes.record(batch_id, _sum_volumes(classified.dropna(subset=["predicted"])))

    return start_deduplicated_stream(spark, inbox, folder, process_batch, pace)


def _sum_daily_drift(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", "day").agg(
        *[F.sum(name).alias(name) for name in DRIFT_SUM_COLUMNS]
    )


def _open_drift_ledger(spark: SparkSession, folder: str) -> Ledger:
    schema = "feed string, day date, n_docs bigint, n_tokens bigint, n_unseen bigint"
    return Ledger(spark, f"{folder}/windows", schema, _sum_daily_drift)


def read_vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running totals and ``unseen_rate`` per feed and ``window_start``."""
    windows = (
        _open_drift_ledger(spark, folder)
        .read()
        .withColumnRenamed("day", "window_start")
    )
    return windows.withColumn("unseen_rate", F.try_divide("n_unseen", "n_tokens"))


def stream_vocabulary_drift(
    spark: SparkSession,
    vocabulary: Vocabulary,
    inbox: str,
    folder: str,
    window_days: int = 7,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Track each feed's out-of-vocabulary rate in sliding windows starting at every UTC midnight.

    Stories are pre-aggregated by day, so only the daily totals are exploded into windows.
    """
    windows = _open_drift_ledger(spark, folder)
    feed = F.coalesce("feed", F.lit(UNKNOWN_FEED)).alias("feed")
    day = utc_date(F.col("published_at")).alias("day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_stories = batch.dropna(subset=["published_at"]).select(
            "doc_id", feed, day, "content"
        )
        stories = vocabulary.count_unseen(with_tokens(valid_stories)).withColumn(
            "n_docs", F.lit(1)
        )
        window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
        windows.record(
            batch_id,
            _sum_daily_drift(
                _sum_daily_drift(stories).withColumn("day", F.explode(window_starts))
            ),
        )

    return start_deduplicated_stream(spark, inbox, folder, process_batch, pace)
