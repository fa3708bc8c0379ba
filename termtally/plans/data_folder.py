"""Input tables and models shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termtally.operators.corpus import select_classes, with_tokens, deduplicate_docs
from termtally.operators.counting import filter_labelled
from termtally.operators.model import Model, train
from termtally.operators.prediction import scorer_for
from termtally.operators.scoring import Scorer
from termtally.operators.text_models import compat_model_from_lines, parse_model_lines
from termtally.sources.corpus import open_corpus
from termtally.sources.storage import new_temp_path
from termtally.sources.tables import read_table, repartition_if_small, table_path
from termtally.sources.text_files import export_model_lines


@dataclass(frozen=True)
class DataFolder:
    """Accessor for a directory containing the standard input tables."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def texts(self, name: str, key: str = "doc_id") -> DataFrame:
        """Read a table for tokenization, repartitioning it by its unique key if it is small."""
        return repartition_if_small(self.table(name), key)

    def output(self, purpose: str) -> str:
        """Return a new temporary path for a job's output."""
        return new_temp_path(self.spark, purpose)

    def listed(self, docs: DataFrame) -> DataFrame:
        """Filter documents to the classes in ``class_list``."""
        return select_classes(docs, self.table("class_list"))

    def training(self) -> DataFrame:
        """Return the tokenized training set."""
        return with_tokens(self.texts("train_docs"))

    def held_out(self) -> DataFrame:
        """Return the tokenized test set, including unlabelled documents."""
        return with_tokens(self.texts("test_docs"))

    def labelled_held_out(self) -> DataFrame:
        """Return the tokenized test documents that have a label."""
        return filter_labelled(self.held_out())

    def deliveries(self) -> DataFrame:
        """Return the raw text of the incoming documents, including duplicates."""
        return repartition_if_small(
            self.table("incoming_docs").select("doc_id", "content")
        )

    def incoming(self) -> DataFrame:
        """Return the tokenized incoming documents. Duplicates are removed during scoring."""
        return with_tokens(self.deliveries())

    def distinct_incoming(self, *columns: str) -> DataFrame:
        """Deduplicate and tokenize incoming documents for counting, keeping extra ``columns``."""
        scan = self.table("incoming_docs").select("doc_id", *columns, "content")
        return with_tokens(
            repartition_if_small(deduplicate_docs(scan), "doc_id", scan=scan)
        )

    def corpus(self) -> DataFrame:
        """Return the tokenized documents of the raw corpus, with their taxonomy and label."""
        files = self.texts("corpus_files", "file_path")
        return with_tokens(open_corpus(self.spark, files).read())

    def model(self) -> Model:
        """Train a model on the training set using the ``documented`` preset."""
        return train(self.training())

    def scorer(self) -> Scorer:
        """Train the ``documented`` model and return its scorer."""
        return scorer_for(self.model())

    def saved_scorer(self) -> Scorer:
        """Build a scorer for the text model in ``model_lines``."""
        return scorer_for(
            compat_model_from_lines(parse_model_lines(self.table("model_lines")))
        )

    def saved_model_files(self) -> str:
        """Export ``model_lines`` as three text files in a new directory and return its path."""
        model_dir = self.output("text-model")
        export_model_lines(self.table("model_lines"), model_dir)
        return model_dir
