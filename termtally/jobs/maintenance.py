"""Jobs that apply incremental changes to a stored training set and a saved model.

Both jobs atomically publish a new version together with its applied edits, so readers see either
the old state or the new one. Updates are idempotent: replayed or superseded changes are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from termtally.operators import changes as edit_rules
from termtally.operators.corpus import select_classes
from termtally.operators.counting import add_tallies
from termtally.operators.model import Model
from termtally.operators.reuse import materialize
from termtally.sources import storage
from termtally.sources.corpus import Source, read_documents, require_table
from termtally.sources.models import SavedModel, load_model, save_model
from termtally.sources.outputs import VersionedOutput
from termtally.sources.tables import write_table, write_tables


def _merge_edits(applied_edits: DataFrame | None, new_changes: DataFrame) -> DataFrame:
    new_changes = new_changes.drop("previous")
    return (
        new_changes
        if applied_edits is None
        else edit_rules.latest_edits(applied_edits.unionByName(new_changes))
    )


def store_training_set(
    spark: SparkSession, source: Source, store: str, overwrite: bool = False
) -> DataFrame:
    """Copy a training set into a store's ``documents`` table so that changes can be applied."""
    docs = read_documents(spark, source).select(*edit_rules.DOCUMENT_COLUMNS)
    with VersionedOutput(spark, store).publish(overwrite) as version:
        return write_table(docs, f"{version}/documents")


def apply_train_changes(spark: SparkSession, store: str, changes: Source) -> DataFrame:
    """Apply upserts and deletes to a stored training set and return the updated ``documents``.

    Changes with an unknown ``op`` are written to the new version's ``quarantine`` table.
    """
    output = VersionedOutput(spark, store)
    old_version = output.current()
    applied_edits = (
        spark.read.parquet(f"{old_version}/edits")
        if storage.exists(spark, f"{old_version}/edits")
        else None
    )
    changes = require_table(spark, changes)
    new_changes = materialize(edit_rules.get_new_changes(changes, applied_edits))
    with output.publish(overwrite=True) as version:
        tables = write_tables(
            version,
            documents=edit_rules.apply_changes(
                spark.read.parquet(f"{old_version}/documents"), new_changes
            ),
            edits=_merge_edits(applied_edits, new_changes.drop("label", "content")),
            quarantine=edit_rules.rejected_changes(changes),
        )
    return tables["documents"]


def update_model(
    spark: SparkSession, folder: str, trained_on: Source, changes: Source
) -> Model:
    """Update a saved model incrementally by recounting only the changed documents.

    ``trained_on`` is the model's original training set, regardless of any changes applied
    since. The result is equivalent to retraining on the updated set.
    """
    saved_model = SavedModel(spark, folder)
    model = saved_model.load()
    applied_edits = saved_model.table("edits")
    model.require_plain("an update")
    changes = require_table(spark, changes)
    new_changes = materialize(
        edit_rules.get_new_changes(
            changes, require_table(spark, trained_on), applied_edits
        )
    )
    count_deltas = edit_rules.compute_count_deltas(new_changes, model.preset)
    classes = saved_model.table("classes")
    if classes is not None:
        count_deltas = select_classes(count_deltas, classes)
    updated_model = Model.from_tally(
        materialize(add_tallies(model.to_tally(), count_deltas)), model.preset
    )
    extra_tables = saved_model.extra_tables() | {
        "edits": _merge_edits(applied_edits, new_changes),
        "quarantine": edit_rules.rejected_changes(changes),
    }
    save_model(updated_model, folder, overwrite=True, extra_tables=extra_tables)
    return load_model(spark, folder)
