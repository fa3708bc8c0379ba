"""Train models incrementally from a stream of labelled documents or document changes."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtally.operators import changes
from termtally.operators.corpus import with_tokens
from termtally.operators.counting import add_tallies, count_docs_and_terms
from termtally.operators.model import DOCUMENTED, Model, Preset
from termtally.operators.reuse import materialize
from termtally.sources import storage
from termtally.sources.outputs import read_run_settings, require_same_settings
from termtally.sources.tables import SCHEMAS
from termtally.streaming.arrivals import TriggerConfig, arriving, start
from termtally.streaming.ledger import INITIAL_BATCH_ID, BucketedLedger, Ledger

CHANGES_SCHEMA = SCHEMAS["train_changes"]


def _open_counts_ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(
        spark, f"{folder}/counts", "label string, term string, n bigint", add_tallies
    )


def _compute_training_counts(docs: DataFrame, preset: Preset) -> DataFrame:
    return count_docs_and_terms(preset.training_view(with_tokens(docs)))


def has_live_model(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a model maintained by one of this module's streams."""
    return storage.exists(spark, _open_counts_ledger(spark, folder).folder)


def load_live_model(spark: SparkSession, folder: str) -> Model:
    """Load the model as of the last committed batch, excluding counts that dropped to zero."""
    preset = Preset(**read_run_settings(spark, folder))
    return Model.from_tally(_open_counts_ledger(spark, folder).read(), preset)


def open_quarantined_changes_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Open the ledger of changes quarantined for an unknown ``op``."""
    return Ledger(
        spark, f"{folder}/quarantine", CHANGES_SCHEMA, changes.rejected_changes
    )


def stream_train_counts(
    spark: SparkSession,
    inbox: str,
    folder: str,
    preset: Preset = DOCUMENTED,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Add each batch of labelled documents to the saved document and term counts."""
    require_same_settings(spark, folder, asdict(preset))
    counts = _open_counts_ledger(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts.record(batch_id, _compute_training_counts(batch, preset))

    return start(
        arriving(spark, inbox, SCHEMAS["train_docs"], pace), folder, process_batch, pace
    )


def stream_model_upkeep(
    spark: SparkSession,
    base: DataFrame,
    inbox: str,
    folder: str,
    preset: Preset = DOCUMENTED,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Apply incoming changes to the model trained on ``base``, matching a full retrain.

    The base documents are counted once and stored, bucketed by id, as their initial versions.
    Each batch reads only the buckets of the changed documents and recounts those documents.
    """
    require_same_settings(spark, folder, asdict(preset))
    counts = _open_counts_ledger(spark, folder)
    quarantine = open_quarantined_changes_ledger(spark, folder)
    change_log = BucketedLedger(
        spark, f"{folder}/edits", CHANGES_SCHEMA, changes.latest_edits
    )
    counts.record(INITIAL_BATCH_ID, _compute_training_counts(base, preset))
    change_log.record(
        INITIAL_BATCH_ID,
        base.selectExpr("bigint(doc_id) AS doc_id", "label", "content"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.record(batch_id, changes.rejected_changes(batch))
        new_changes = materialize(
            changes.get_new_changes(batch, change_log.near(batch, before=batch_id))
        )
        change_log.record(batch_id, new_changes.drop("previous"))
        counts.record(batch_id, changes.compute_count_deltas(new_changes, preset))

    return start(
        arriving(spark, inbox, CHANGES_SCHEMA, pace), folder, process_batch, pace
    )
