"""Jobs that train a model and save it as tables or text files."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from termtally.errors import InputError
from termtally.functions.model_text import MODEL_FILES
from termtally.operators import counting
from termtally.operators.corpus import require_unique_ids, with_tokens
from termtally.operators.model import COMPAT, DOCUMENTED, Model, Preset
from termtally.operators.reuse import materialize
from termtally.operators.text_models import fits_text_format, get_rejected_counts
from termtally.sources import storage
from termtally.sources.corpus import (
    Classes,
    Source,
    describe_inputs,
    build_label_table,
    open_table,
    read_documents,
)
from termtally.sources.models import (
    CLASS_TOTALS,
    DOC_COUNTS,
    TERM_COUNTS,
    load_model,
    train_into,
    write_manifest,
)
from termtally.sources.outputs import VersionedOutput, require_same_settings
from termtally.sources.tables import write_table
from termtally.sources.text_files import scan_model_lines, write_text_model


class TrainingStopped(Exception):
    """Raised when a resumable run stops at the step named by ``stop_in``."""


def train_model(
    spark: SparkSession,
    source: Source,
    folder: str,
    classes: Classes | None = None,
    preset: Preset = DOCUMENTED,
    taxonomy: str | None = None,
    overwrite: bool = False,
) -> Model:
    """Train on the labelled documents, save the count tables, and return the saved model.

    A table with a null or duplicate ``doc_id`` is rejected. If given, ``classes`` is saved
    with the model so that later updates apply the same filter.
    """
    if not overwrite:
        VersionedOutput(spark, folder).require_unused()
    table = open_table(spark, source)
    if table is not None:
        require_unique_ids(read_documents(spark, table))
    docs = with_tokens(read_documents(spark, source, classes, taxonomy, in_pieces=True))
    extra_tables = (
        {}
        if classes is None
        else {"classes": build_label_table(spark, classes, taxonomy)}
    )
    train_into(docs, folder, preset, overwrite=overwrite, extra_tables=extra_tables)
    return load_model(spark, folder)


def train_text_model(
    spark: SparkSession,
    source: Source,
    doc_counts_folder: str,
    term_counts_folder: str,
    token_totals_folder: str,
    classes: Classes,
    taxonomy: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Train a ``compat`` model, write it as three sorted text files, and return their lines.

    The output folders must not exist. Labels and terms the format cannot represent are written
    with their counts to ``quarantine``, by default next to the term counts. Outputs are
    written sequentially, so a failure prevents the remaining writes.
    """
    folders = (doc_counts_folder, term_counts_folder, token_totals_folder)
    quarantine = quarantine or f"{term_counts_folder.rstrip('/')}-quarantine"
    if len({*folders, quarantine}) < 4:
        raise InputError("each output needs a folder of its own")
    if not isinstance(classes, DataFrame) and not classes:
        raise InputError("name at least one class")
    storage.require_absent(spark, *folders, quarantine)

    docs = with_tokens(read_documents(spark, source, classes, taxonomy, in_pieces=True))
    counts = materialize(counting.count_docs_and_terms(COMPAT.training_view(docs)))
    write_table(get_rejected_counts(counts), quarantine)
    paths = dict(zip(MODEL_FILES, folders))
    write_text_model(counts.filter(fits_text_format()), paths)
    return scan_model_lines(spark, paths).select("file_name", "line")


def train_resumably(
    spark: SparkSession,
    source: Source,
    folder: str,
    classes: Classes | None = None,
    preset: Preset = DOCUMENTED,
    taxonomy: str | None = None,
    stop_in: str | None = None,
) -> Model:
    """Train in three checkpointed steps so that an interrupted run can be resumed.

    Completed steps are reused and incomplete ones are rerun. Class totals are computed from the
    saved term counts, not the corpus, and the model is published only after all three steps.
    Resuming requires the same data and settings as the original run.
    ``stop_in`` names a step to interrupt, for testing recovery.
    """
    settings = {"preset": asdict(preset), "taxonomy": taxonomy}
    require_same_settings(
        spark, folder, describe_inputs(spark, source, classes) | settings
    )
    docs = with_tokens(read_documents(spark, source, classes, taxonomy, in_pieces=True))
    tables = {}

    def run_step(name: str, df: DataFrame) -> DataFrame:
        def write_checkpoint(version: str) -> None:
            write_table(df, f"{version}/table")
            if name == stop_in:
                raise TrainingStopped(f"stopped before finishing {name}")

        path = f"{VersionedOutput(spark, f'{folder}/{name}').ensure(write_checkpoint)}/table"
        saved_table = spark.read.schema(df.schema).parquet(path)
        tables[name] = (path.removeprefix(f"{folder}/"), saved_table)
        return saved_table

    run_step(DOC_COUNTS, counting.count_docs_per_class(docs))
    term_counts = run_step(
        TERM_COUNTS, counting.count_terms_per_class(preset.training_view(docs))
    )
    run_step(CLASS_TOTALS, counting.class_totals(term_counts))
    VersionedOutput(spark, folder).ensure(
        lambda version: write_manifest(version, tables, preset)
    )
    return load_model(spark, folder)
