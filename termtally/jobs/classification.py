"""Jobs that classify documents with a saved model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import ModelError
from termtally.operators import text_models
from termtally.operators.corpus import (
    with_tokens,
    exclude_overlapping_docs,
    deduplicate_docs,
)
from termtally.operators.joins import (
    join_by_document,
    join_document_values,
    materialize_and_measure,
)
from termtally.operators.model import Model
from termtally.operators.novelty import DEFAULT_FALSE_ALARMS, detect_novelty
from termtally.operators.prediction import classify, route_by_confidence, scorer_for
from termtally.operators.pruning import TilePruner
from termtally.operators.reuse import create_literal_table
from termtally.operators.scoring import Scorer
from termtally.session import run_concurrently
from termtally.sources.corpus import Source, read_documents, read_unlabelled
from termtally.sources.models import has_saved_model, load_model
from termtally.sources.outputs import VersionedOutput, resolve_version_path
from termtally.sources.scorers import has_packed_model, load_scorer, save_scorer
from termtally.sources.tables import MODEL_LINES_SCHEMA, write_table, write_tables
from termtally.sources.text_files import (
    get_max_count_digits,
    read_ordered_model_lines,
    read_model_lines,
)
from termtally.streaming.training import has_live_model, load_live_model

log = logging.getLogger(__name__)

DEFAULT_CONFIDENCE = 0.9
REVIEW_FOLDER = "any"


@dataclass(frozen=True)
class LoadedModel:
    """A loaded model and any tables of records quarantined during loading."""

    model: Model
    set_aside: dict[str, DataFrame]


def open_model(
    spark: SparkSession,
    location: str,
    strict: bool = False,
    max_digits: int | None = None,
) -> LoadedModel:
    """Load a model from tables, a streaming job's directory or text files (scored as ``compat``).

    Malformed text lines go to the ``quarantine`` table with a warning, or fail the job if
    ``strict`` is set. ``max_digits`` limits the digits per count and defaults to the limit
    recorded when the model was written.
    """
    if has_saved_model(spark, location):
        return LoadedModel(load_model(spark, location), {})
    if has_live_model(spark, location):
        return LoadedModel(load_live_model(spark, location), {})
    if has_packed_model(spark, location):
        raise ModelError(
            f"{location} is packed and has no counts; name the model that it is from"
        )
    location = resolve_version_path(spark, location)
    digit_limit = max_digits or get_max_count_digits(spark, location)
    parsed_lines = text_models.parse_model_lines(
        read_ordered_model_lines(spark, location), digit_limit
    )
    model, n_malformed = run_concurrently(
        spark,
        lambda: text_models.compat_model_from_lines(parsed_lines),
        text_models.get_malformed_lines(parsed_lines).count,
    )
    if not n_malformed:
        return LoadedModel(
            model, {"quarantine": create_literal_table(spark, [], MODEL_LINES_SCHEMA)}
        )
    numbered_lines = text_models.parse_model_lines(
        read_model_lines(spark, location), digit_limit
    )
    if strict:
        text_models.require_well_formed(numbered_lines)
    log.warning(
        "%d malformed lines of %s are left out of the model", n_malformed, location
    )
    return LoadedModel(
        model, {"quarantine": text_models.get_malformed_lines(numbered_lines)}
    )


def open_scorer(
    spark: SparkSession,
    location: str,
    strict: bool = False,
    max_digits: int | None = None,
) -> tuple[Scorer, dict[str, DataFrame]]:
    """Load a model, packing it if needed, and return its scorer and any quarantine tables."""
    if has_packed_model(spark, location):
        return load_scorer(spark, location), {}
    loaded = open_model(spark, location, strict, max_digits)
    return scorer_for(loaded.model), loaded.set_aside


def pack_model(
    spark: SparkSession,
    model_location: str,
    output: str,
    strict: bool = False,
    max_digits: int | None = None,
    overwrite: bool = False,
) -> Scorer:
    """Save a model in its packed scoring format, bucketed by term.

    Batch and streaming jobs can then classify without packing or shuffling the model.
    """
    if not overwrite:
        VersionedOutput(spark, output).require_unused()
    scorer, _ = open_scorer(spark, model_location, strict, max_digits)
    save_scorer(scorer, output, overwrite)
    return load_scorer(spark, output)


def classify_documents(
    spark: SparkSession,
    model_location: str,
    source: Source,
    output: str,
    strict: bool = False,
    max_digits: int | None = None,
    overwrite: bool = False,
    skip_tiles: bool = False,
) -> DataFrame:
    """Write each document's most likely class and its score to ``predictions``.

    Rows that share a ``doc_id`` must be duplicates and produce a single prediction. For models
    with many classes, ``skip_tiles`` prunes tiles (blocks of classes) that cannot contain the
    top score, without changing the predictions.
    """
    scorer, quarantine_tables = open_scorer(spark, model_location, strict, max_digits)
    with VersionedOutput(spark, output).publish(overwrite) as version_path:
        docs = with_tokens(read_unlabelled(spark, source))
        predictions = (
            TilePruner(scorer).classify(docs) if skip_tiles else classify(docs, scorer)
        )
        return write_tables(version_path, predictions=predictions, **quarantine_tables)[
            "predictions"
        ]


def route_documents(
    spark: SparkSession,
    scorer: Scorer,
    source: Source,
    output: str,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Route each document to ``route=filed/folder=<class>`` or ``route=review/folder=any``.

    Every run publishes a complete new version, with each document in exactly one partition.
    """
    scorer.require_single("routing")
    docs = read_unlabelled(spark, source)
    routes = route_by_confidence(scorer.score(with_tokens(docs)), min_confidence)
    routes = routes.select("doc_id", "predicted", "confidence", "route")
    routed_docs = join_by_document(routes, deduplicate_docs(docs))
    folder = F.when(F.col("route") == "filed", F.col("predicted")).otherwise(
        REVIEW_FOLDER
    )
    with VersionedOutput(spark, output).publish(overwrite=True) as version_path:
        output_docs = routed_docs.withColumn("folder", folder)
        return write_table(
            output_docs, f"{version_path}/documents", ("route", "folder")
        ).drop("folder")


def detect_novel_stories(
    spark: SparkSession,
    model: Model,
    trained_on: Source,
    test_source: Source,
    stories: Source,
    output: str,
    false_alarms: float = DEFAULT_FALSE_ALARMS,
    overwrite: bool = False,
) -> DataFrame:
    """Detect stories that match none of a model's classes and write them to ``novel``.

    The threshold is calibrated on labelled test documents whose ids are not in ``trained_on``,
    for a false positive rate of about ``false_alarms``. Returns the written ``verdicts`` table,
    with each story's ``fit``, ``p_value`` and ``novel`` flag.
    """
    docs = read_unlabelled(spark, stories)
    held_out = exclude_overlapping_docs(
        read_documents(spark, test_source), read_documents(spark, trained_on)
    )
    with VersionedOutput(spark, output).publish(overwrite) as version_path:
        novelty_scores = detect_novelty(
            with_tokens(docs), model, with_tokens(held_out), false_alarms
        )
        results = write_table(novelty_scores, f"{version_path}/verdicts")
        novel_docs = join_document_values(
            docs, materialize_and_measure(results.filter("novel").drop("novel"))
        )
        write_table(deduplicate_docs(novel_docs), f"{version_path}/novel")
    return results
