"""Apply change data capture (CDC) records to a training set and compute model count deltas.

A *change* has ``change_id``, ``doc_id``, ``op``, ``label``, ``content`` and ``changed_at``.
A ``put`` upserts a whole document and a ``delete`` removes it. A document's *edit* is its
latest change, ordered by ``changed_at`` and then ``change_id``. Retaining the edits, including
deletes as tombstones, makes it safe to process duplicate and late-arriving changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.corpus import with_tokens
from termtally.operators.counting import count_docs_and_terms
from termtally.operators.joins import join_by_document
from termtally.operators.model import DOCUMENTED, Preset
from termtally.operators.ranking import get_latest_per_key
from termtally.operators.sparse_join import join_broadcast_or_sparse

PUT, DELETE = "put", "delete"
CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]
DOCUMENT_COLUMNS = ["doc_id", "label", "content"]


def _has_known_op() -> Column:
    return F.coalesce(F.col("op").isin(PUT, DELETE), F.lit(False))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return changes whose ``op`` is neither ``put`` nor ``delete``, deduplicated by ``change_id``."""
    return changes.filter(~_has_known_op()).dropDuplicates(["change_id"])


def latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each document."""
    return get_latest_per_key(
        changes.filter(_has_known_op()), ["doc_id"], CHANGE_ORDER_COLUMNS
    )


def get_new_changes(changes: DataFrame, *history: DataFrame | None) -> DataFrame:
    """Return each document's latest change, if newer than ``history``, with its ``previous`` version.

    ``history`` holds the applied edits and any base documents; base documents predate all changes.
    It is not fully shuffled as long as the changed ids, or a filter built on them, can be broadcast.
    """
    versions = changes.limit(0)
    for table in filter(None, history):
        versions = versions.unionByName(table, allowMissingColumns=True).select(
            *changes.columns
        )
    matched_versions = join_broadcast_or_sparse(
        versions, changes.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    previous = get_latest_per_key(
        matched_versions, ["doc_id"], CHANGE_ORDER_COLUMNS
    ).select(
        "doc_id",
        F.struct(*CHANGE_ORDER_COLUMNS).alias("_age"),
        F.when(~F.col("op").eqNullSafe(DELETE), F.struct("label", "content")).alias(
            "previous"
        ),
    )
    is_newer = F.col("_age").isNull() | (
        F.struct(*CHANGE_ORDER_COLUMNS) > F.col("_age")
    )
    new_changes = join_by_document(latest_edits(changes), previous, "left").filter(
        is_newer
    )
    return new_changes.select(*changes.columns, "previous")


def apply_changes(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes, tagging each document with its last ``change_id``, if any.

    Unchanged documents are not shuffled if the edited ids can be broadcast. If only a filter
    built on the ids can be broadcast, just its few false positives are shuffled.
    """
    unchanged = join_broadcast_or_sparse(
        docs, edits.select("doc_id"), ["doc_id"], "left_anti"
    )
    upserts = edits.filter(F.col("op") == PUT).select(*DOCUMENT_COLUMNS, "change_id")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def compute_count_deltas(
    new_changes: DataFrame, preset: Preset = DOCUMENTED
) -> DataFrame:
    """Compute tally deltas by weighting previous document versions -1 and new versions +1."""
    removed = new_changes.select("previous.*", F.lit(-1).alias("sign"))
    added = new_changes.filter(F.col("op") == PUT).select(
        "label", "content", F.lit(1).alias("sign")
    )
    versions = preset.training_view(with_tokens(removed.unionByName(added)))
    return count_docs_and_terms(versions, weight=F.col("sign")).filter(F.col("n") != 0)
