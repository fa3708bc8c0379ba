"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtally.errors import TermTallyError
from termtally.functions.model_text import NARROW_MAX_DIGITS, WIDE_MAX_DIGITS
from termtally.jobs import (
    classification,
    corpus,
    evaluation,
    maintenance,
    retraining,
    text_models,
    training,
)
from termtally.operators.evaluation import build_confusion_report, build_metrics_report
from termtally.operators.explanation import Vocabulary
from termtally.operators.model import PRESETS, Model
from termtally.operators.scoring import Scorer
from termtally.operators.splitting import compute_split_sizes
from termtally.plans.catalog import all_queries
from termtally.session import build_session
from termtally.sources.corpus import require_table
from termtally.sources.tables import write_table
from termtally.sources.trees import open_tree
from termtally.streaming import classification as classifying_streams
from termtally.streaming import monitoring as monitoring_streams
from termtally.streaming import training as training_streams
from termtally.streaming.arrivals import TriggerConfig

MAX_DISPLAY_ROWS = 40
MAX_DISPLAY_CLASSES = 12


def run_query(
    spark: SparkSession, query: str, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Run a predefined query against a directory of the standard tables."""
    result = all_queries()[query](spark, data_dir)
    return write_table(result, save_to) if save_to else result


# Each argument is named after the job parameter it maps to.
ARGUMENTS = {
    "source": {"help": "a folder tree, a pack or a Parquet table"},
    "tree": {"help": "the root of a folder tree"},
    "train_source": {"help": "the training documents"},
    "test_source": {"help": "the labelled test documents"},
    "trained_on": {"help": "the table from which the model was first trained"},
    "base": {"help": "the table of documents that the changes apply to"},
    "changes": {"help": "a table of changes"},
    "stories": {"help": "the incoming stories"},
    "reviews": {"help": "a table of editors' labels"},
    "model": {"help": "a saved model"},
    "model_location": {
        "help": "a saved model: tables, packed, text files or a stream's folder"
    },
    "model_folder": {"help": "a model saved as tables"},
    "scorer": {"metavar": "model", "help": "a saved model, best a packed one"},
    "vocabulary": {
        "metavar": "model",
        "help": "the saved model whose terms count as known",
    },
    "output": {"help": "the output folder"},
    "folder": {"help": "the job's own folder"},
    "root": {"help": "the root of the new tree"},
    "store": {"help": "the folder of the stored training set"},
    "report_folder": {"help": "where the report goes"},
    "doc_counts_folder": {"help": "output: documents per class"},
    "term_counts_folder": {"help": "output: occurrences per class and term"},
    "token_totals_folder": {"help": "output: tokens per class"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "story_inbox": {"help": "the folder in which stories arrive"},
    "review_inbox": {"help": "the folder in which editors' labels arrive"},
    "classes": {
        "nargs": "+",
        "help": "labels, or taxonomy/label where a job spans taxonomies",
    },
    "query": {
        "metavar": "query",
        "choices": sorted(all_queries()),
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "a folder of the standard tables"},
    "--classes": {"nargs": "+", "help": "use only these classes"},
    "--taxonomy": {"help": "use only this top folder of the corpus"},
    "--preset": {"choices": sorted(PRESETS), "help": "the formula"},
    "--ratio": {"type": float, "help": "the share that trains (default 0.8)"},
    "--seed": {"type": int, "help": "decides the split (default 42)"},
    "--as-files": {"action": "store_true", "help": "write plain folder trees as well"},
    "--bytes-per-file": {"type": int, "help": "text per packed file"},
    "--format": {"dest": "pack_format", "choices": sorted(corpus.PACK_WRITERS)},
    "--quarantine": {"help": "where rejected labels and terms go"},
    "--strict": {"action": "store_true", "help": "stop at a malformed model line"},
    "--max-digits": {
        "type": int,
        "choices": [NARROW_MAX_DIGITS, WIDE_MAX_DIGITS],
        "help": "the longest count in a text model (default: as its writer recorded, else 10)",
    },
    "--min-confidence": {
        "type": float,
        "help": "needed to file a document (default 0.9)",
    },
    "--false-alarms": {
        "type": float,
        "help": "the share of known stories to flag (default 0.05)",
    },
    "--skip-tiles": {
        "action": "store_true",
        "help": "bound scores to spare work on many classes",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "publish a new version of an existing output",
    },
    "--every": {
        "dest": "pace",
        "metavar": "INTERVAL",
        "help": "keep running, as in '1 minute'",
    },
    "--save-to": {"help": "write the result as a new Parquet table"},
}

# Commands whose source may be a directory tree with an inventory.
TREE_COMMANDS = (
    "manifest split pack train train-resumably train-text classify route run".split()
)
TEXT_OPTIONS = "--strict --max-digits --overwrite"

COMMANDS: dict[str, tuple[Callable, str]] = {
    "manifest": (corpus.list_manifest, "source --classes"),
    "inventory": (corpus.write_inventory, "tree output --overwrite"),
    "split": (
        corpus.split_corpus,
        "source output classes --ratio --seed --as-files --overwrite",
    ),
    "pack": (
        corpus.pack_corpus,
        "source output --classes --format --bytes-per-file --overwrite",
    ),
    "unpack": (corpus.unpack_corpus, "source root"),
    "train": (
        training.train_model,
        "source folder --classes --taxonomy --preset --overwrite",
    ),
    "train-resumably": (
        training.train_resumably,
        "source folder --classes --taxonomy --preset",
    ),
    "train-text": (
        training.train_text_model,
        "source doc_counts_folder term_counts_folder token_totals_folder classes "
        "--taxonomy --quarantine",
    ),
    "pack-model": (classification.pack_model, f"model_location output {TEXT_OPTIONS}"),
    "classify": (
        classification.classify_documents,
        f"model_location source output --skip-tiles {TEXT_OPTIONS}",
    ),
    "find-novel": (
        classification.detect_novel_stories,
        "model trained_on test_source stories output --false-alarms --overwrite",
    ),
    "route": (classification.route_documents, "scorer source output --min-confidence"),
    "evaluate": (
        evaluation.evaluate_saved_model,
        f"model_location test_source report_folder --taxonomy {TEXT_OPTIONS}",
    ),
    "train-evaluate": (
        evaluation.train_and_evaluate,
        "train_source test_source report_folder --taxonomy --preset --overwrite",
    ),
    "run": (
        evaluation.corpus_to_metrics,
        "source folder classes --ratio --seed --preset",
    ),
    "import-models": (text_models.import_text_models, f"source output {TEXT_OPTIONS}"),
    "audit-models": (
        text_models.audit_text_models,
        "source output --max-digits --overwrite",
    ),
    "merge-models": (text_models.merge_text_models, f"source output {TEXT_OPTIONS}"),
    "export-model": (text_models.export_text_model, "model_folder output --overwrite"),
    "store": (maintenance.store_training_set, "source store --overwrite"),
    "apply-changes": (maintenance.apply_train_changes, "store changes"),
    "update-model": (maintenance.update_model, "folder trained_on changes"),
    "retrain": (
        retraining.retrain_from_reviews,
        "model_folder trained_on stories reviews test_source",
    ),
    "stream-train": (
        training_streams.stream_train_counts,
        "inbox folder --preset --every",
    ),
    "stream-upkeep": (
        training_streams.stream_model_upkeep,
        "base inbox folder --preset --every",
    ),
    "stream-classify": (
        classifying_streams.stream_classify,
        "scorer inbox folder --every",
    ),
    "stream-reviews": (
        classifying_streams.stream_review_confusion,
        "scorer story_inbox review_inbox folder --every",
    ),
    "stream-volumes": (
        monitoring_streams.stream_class_volumes,
        "scorer inbox folder --every",
    ),
    "stream-drift": (
        monitoring_streams.stream_vocabulary_drift,
        "vocabulary inbox folder --every",
    ),
    "query": (run_query, "query data_dir --save-to"),
}


def _model(spark: SparkSession, location: str) -> Model:
    model = classification.open_model(spark, location, strict=True).model
    model.require_single("this command")
    return model


def _scorer(spark: SparkSession, location: str) -> Scorer:
    scorer, _ = classification.open_scorer(spark, location, strict=True)
    scorer.require_single("this command")
    return scorer


# Loaders that convert string arguments into the objects that jobs expect.
LOADERS: dict[str, Callable[[SparkSession, str], object]] = {
    "base": require_table,
    "model": _model,
    "scorer": _scorer,
    "vocabulary": lambda spark, location: Vocabulary.of_model(_model(spark, location)),
    "preset": lambda _, name: PRESETS[name],
    "pace": lambda _, interval: TriggerConfig(interval),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="termtally", description="Text classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in COMMANDS.items():
        description = job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        if name in TREE_COMMANDS:
            subparser.add_argument(
                "--inventory", help="a table of the tree's files, to list nothing"
            )
    return parser


def _build_report_tables(report: evaluation.Report) -> list[DataFrame]:
    labels = sorted(row.label for row in report.metrics.take(MAX_DISPLAY_CLASSES + 1))
    if (
        "taxonomy" in report.metrics.columns
        or not 0 < len(labels) <= MAX_DISPLAY_CLASSES
    ):
        return [report.metrics.orderBy(*report.metrics.columns), report.macro]
    return [
        build_confusion_report(report.confusion, labels),
        build_metrics_report(report.metrics, labels),
    ]


def _await_or_show_result(result: object) -> None:
    """Wait for a streaming query to terminate, or print a summary of a batch job's result."""
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS)
        case Model():
            _await_or_show_result(result.class_stats.orderBy("label"))
        case Scorer():
            _await_or_show_result(result.candidates.orderBy("label"))
        case corpus.SplitResult():
            _await_or_show_result(
                compute_split_sizes(result.documents, ["taxonomy"]).orderBy(
                    "taxonomy", "label"
                )
            )
        case evaluation.Report():
            for table in _build_report_tables(result):
                _await_or_show_result(table)
        case _:
            print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        for name in LOADERS.keys() & args.keys():
            args[name] = LOADERS[name](spark, args[name])
        if "inventory" in args:
            inventory = require_table(spark, args.pop("inventory"))
            args["source"] = open_tree(spark, args["source"], inventory)
        _await_or_show_result(job(spark, **args))
    except (TermTallyError, SparkRuntimeException) as error:
        print(f"termtally: {error}", file=sys.stderr)
        return 1
    return 0
