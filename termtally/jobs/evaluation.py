"""Jobs that evaluate a model on labelled documents and write the report."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import ModelError, OutputError
from termtally.jobs.classification import open_scorer
from termtally.jobs.corpus import SPLIT_COLUMNS, SPLIT_SCHEMA, split_documents
from termtally.operators import evaluation
from termtally.operators.corpus import CLASS_KEY, with_tokens
from termtally.operators.counting import filter_labelled
from termtally.operators.joins import join_summary
from termtally.operators.model import COMPAT, DOCUMENTED, Model, Preset, train
from termtally.operators.prediction import classify, predict, scorer_for
from termtally.operators.reuse import coalesce_if_literal, observed, pin
from termtally.operators.splitting import DEFAULT_RATIO, DEFAULT_SEED, train_and_test
from termtally.sources import storage
from termtally.sources.corpus import (
    Classes,
    Corpus,
    Source,
    fingerprint_agg,
    open_corpus,
    read_documents,
)
from termtally.sources.models import has_saved_model, load_model, train_into
from termtally.sources.outputs import VersionedOutput, require_same_settings
from termtally.sources.tables import repartition_if_small, write_tables


@dataclass(frozen=True)
class Report:
    """The result tables of a model evaluation.

    Attributes:
        confusion: ``actual``, ``predicted`` and ``n`` for every pair of classes.
        metrics: ``tp``, ``fp``, ``fn``, ``precision``, ``recall`` and ``f1`` per class.
        macro: the unweighted means of precision, recall and F1.
    """

    confusion: DataFrame
    metrics: DataFrame
    macro: DataFrame

    @classmethod
    def of(
        cls, predictions: DataFrame, classes: DataFrame, by: Sequence[str] = ()
    ) -> "Report":
        """Build a report covering the given classes and any others in the test set."""
        counts = pin(evaluation.compute_confusion_counts(predictions, by))
        metrics = pin(
            evaluation.compute_class_metrics(
                evaluation.compute_class_outcomes(counts, classes, by)
            )
        )
        confusion = evaluation.build_confusion_matrix(counts, metrics, by)
        return cls(confusion, metrics, evaluation.compute_macro_metrics(metrics, by))

    @classmethod
    def read(cls, spark: SparkSession, version: str) -> "Report":
        """Read a report from a version folder."""
        return cls(
            *(spark.read.parquet(f"{version}/{field.name}") for field in fields(cls))
        )

    def write(self, version: str, **extra_tables: DataFrame) -> "Report":
        """Write the tables to a version folder and return the saved report."""
        report_tables = {
            name: coalesce_if_literal(table) for name, table in vars(self).items()
        }
        written = write_tables(version, **report_tables, **extra_tables)
        return Report(*(written[name] for name in report_tables))


def evaluate_saved_model(
    spark: SparkSession,
    model_location: str,
    test_source: Source,
    report_folder: str,
    taxonomy: str | None = None,
    strict: bool = False,
    max_digits: int | None = None,
    overwrite: bool = False,
) -> Report:
    """Evaluate a saved model on test documents from the classes it can predict.

    ``taxonomy`` filters the corpus, and selects the model if there is one per taxonomy.
    """
    scorer, quarantine_tables = open_scorer(spark, model_location, strict, max_digits)
    classes = scorer.candidates
    columns = ["doc_id", "label", "content"]
    if taxonomy is not None and scorer.packed.by == ("taxonomy",):
        classes = classes.filter(F.col("taxonomy") == taxonomy)
        columns.append(F.lit(taxonomy).alias("taxonomy"))
    else:
        scorer.require_single("an evaluation")
    with VersionedOutput(spark, report_folder).publish(overwrite) as version:
        test_docs = read_documents(spark, test_source, classes, taxonomy)
        predictions = classify(with_tokens(test_docs.select(*columns)), scorer)
        return Report.of(predictions, classes).write(version, **quarantine_tables)


def train_and_evaluate(
    spark: SparkSession,
    train_source: Source,
    test_source: Source,
    report_folder: str,
    preset: Preset = DOCUMENTED,
    taxonomy: str | None = None,
    overwrite: bool = False,
) -> Report:
    """Train on one dataset and evaluate on another. Classes unseen in training have recall 0."""

    def read_labelled_docs(source: Source) -> DataFrame:
        docs = read_documents(spark, source, taxonomy=taxonomy)
        return with_tokens(filter_labelled(docs).select("doc_id", "label", "content"))

    with VersionedOutput(spark, report_folder).publish(overwrite) as version:
        model = train(read_labelled_docs(train_source), preset)
        scorer = scorer_for(model)
        if scorer.candidates.isEmpty():
            raise ModelError(
                "the model has no class to predict: none has labelled text"
            )
        predictions = classify(read_labelled_docs(test_source), scorer)
        return Report.of(predictions, model.class_stats).write(version)


def corpus_to_metrics(
    spark: SparkSession,
    source: Source,
    classes: Classes,
    folder: str,
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    preset: Preset = COMPAT,
) -> Report:
    """Split a raw corpus, then train, predict and evaluate for all taxonomies at once.

    Writes ``split``, ``model`` and ``report`` under ``folder``. Each step reads the previous
    step's saved output, and an interrupted run resumes at the first incomplete step. Resuming
    requires the same data and settings as the original run.
    """
    require_same_settings(
        spark, folder, {"ratio": ratio, "seed": seed, "preset": asdict(preset)}
    )
    split = _ensure_split(
        open_corpus(spark, source, classes), f"{folder}/split", ratio, seed
    )
    train_docs, test_docs = train_and_test(
        with_tokens(split.withColumnRenamed("file_path", "doc_id"))
    )
    by = ("taxonomy",)
    model_folder = f"{folder}/model"
    report_output = VersionedOutput(spark, f"{folder}/report")
    if not has_saved_model(spark, model_folder):
        train_into(train_docs, model_folder, preset, by)
    if latest_version := report_output.latest():
        return Report.read(spark, latest_version)
    with report_output.publish(overwrite=True) as version:
        model = load_model(spark, model_folder)
        report = Report.of(predict(test_docs, model), model.class_stats, by)
        return replace(report, metrics=_with_split_sizes(report.metrics, model)).write(
            version
        )


def _ensure_split(corpus: Corpus, folder: str, ratio: float, seed: int) -> DataFrame:
    """Return the saved split. If missing, write it and fingerprint the corpus in the same pass."""
    spark = corpus.index.sparkSession
    fingerprint = fingerprint_agg(*corpus.index.columns)
    output = VersionedOutput(spark, folder)
    if version := output.latest():
        saved_fingerprint = storage.read_json(spark, f"{version}/source.json")[
            "fingerprint"
        ]
        if saved_fingerprint != corpus.index.agg(fingerprint).first()[0]:
            raise OutputError(f"{folder} was started with different data or classes")
    else:
        with output.publish(overwrite=True) as version:

            def write_split(df: DataFrame) -> None:
                writer = df.select(*SPLIT_COLUMNS).write.partitionBy("split")
                writer.parquet(f"{version}/documents")

            split = split_documents(corpus, ratio, seed)
            partitioned = (
                split
                if corpus.tree
                else repartition_if_small(split, "file_path", scan=corpus.index)
            )
            _, source_metadata = observed(
                partitioned, write_split, fingerprint=fingerprint
            )
            storage.write_json(spark, f"{version}/source.json", source_metadata)
    return spark.read.schema(SPLIT_SCHEMA).parquet(f"{version}/documents")


def _with_split_sizes(metrics: DataFrame, model: Model) -> DataFrame:
    """Add ``n_train`` and ``n_test``, reusing the counts in the model and the metrics."""
    n_train = F.zeroifnull("n_docs").alias("n_train")
    n_test = (F.col("tp") + F.col("fn")).alias("n_test")
    columns = [*CLASS_KEY, n_train, n_test, *metrics.drop(*CLASS_KEY).columns]
    return join_summary(metrics, model.class_stats, CLASS_KEY).select(*columns)
