"""Read file streams and process each micro-batch with regular batch operators."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtally.operators.joins import broadcast_if_small
from termtally.operators.reuse import materialize
from termtally.sources.tables import SCHEMAS
from termtally.streaming.ledger import BucketedLedger

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limit for a streaming query.

    Attributes:
        interval: time between micro-batches, such as ``"1 minute"``. If unset, the query
            processes all available files and stops.
        max_files: maximum number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int = 1000


def arriving(
    spark: SparkSession, input_dir: str, schema: str, config: TriggerConfig
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files at any depth under ``input_dir``."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": config.max_files}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def start(
    df: DataFrame, folder: str, handler: BatchHandler, config: TriggerConfig
) -> StreamingQuery:
    """Call ``handler(batch, batch_id)`` for each micro-batch, checkpointing under ``folder``.

    After an interruption, Spark replays the last batch with the same id and the same rows.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.foreachBatch(handler).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/progress").start()


def start_deduplicated_stream(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    handler: BatchHandler,
    config: TriggerConfig,
) -> StreamingQuery:
    """Like ``start``, but read incoming stories and deduplicate them across batches by ``doc_id``.

    The state holds ids, not content, and only distinct ids are shuffled for the lookup. Duplicates
    within a batch are left to the handler; scoring already removes them.
    """
    seen_ids = BucketedLedger(
        spark, f"{folder}/seen", "doc_id bigint", lambda ids: ids.distinct()
    )

    def process_new_stories(batch: DataFrame, batch_id: int) -> None:
        ids = materialize(batch.select("doc_id").distinct())
        seen_ids.record(batch_id, ids)
        duplicate_ids = broadcast_if_small(
            materialize(seen_ids.fetch(ids, before=batch_id))
        )
        handler(batch.join(duplicate_ids, "doc_id", "left_anti"), batch_id)

    return start(
        arriving(spark, input_dir, SCHEMAS["incoming_docs"], config),
        folder,
        process_new_stories,
        config,
    )
