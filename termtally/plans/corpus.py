"""Queries that list, read, profile, split and pack a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions import paths
from termtally.jobs import corpus as jobs
from termtally.operators import corpus, splitting
from termtally.operators.model import COMPAT
from termtally.plans.data_folder import DataFolder
from termtally.sources import corpus as sources
from termtally.sources.trees import open_tree


def _unpack_file_tree(data: DataFolder) -> str:
    """Unpack ``corpus_files`` into a directory tree and return its root path."""
    root = data.output("tree")
    jobs.unpack_corpus(data.spark, data.texts("corpus_files", "file_path"), root)
    return root


def _open_listed_corpus(data: DataFolder) -> sources.Corpus:
    return sources.open_corpus(
        data.spark, _unpack_file_tree(data), data.table("class_list")
    )


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 80/20 split of the listed classes and read it back."""
    data = DataFolder(spark, data_dir)
    files = data.table("corpus_files")
    classes = data.table("class_list")
    return jobs.split_corpus(spark, files, classes, data.output("split")).documents


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all documents into a few large files, byte for byte, and read them back."""
    data = DataFolder(spark, data_dir)
    return jobs.pack_corpus(spark, _unpack_file_tree(data), data.output("pack"))


def pack_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into Hadoop SequenceFiles, using a manifest to avoid directory listing."""
    data = DataFolder(spark, data_dir)
    tree = open_tree(
        spark, _unpack_file_tree(data), data.table("corpus_files").select("file_path")
    )
    return jobs.pack_corpus(spark, tree, data.output("pack"), pack_format="sequence")


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's status, class and ``listed`` flag from its path alone."""
    data = DataFolder(spark, data_dir)
    return jobs.list_manifest(
        spark, data.table("corpus_files"), data.table("class_list")
    )


def scan_token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per line of the files in the listed class directories."""
    return _open_listed_corpus(DataFolder(spark, data_dir)).lines().drop("taxonomy")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file in the listed class directories, preserving token order."""
    docs = _open_listed_corpus(DataFolder(spark, data_dir)).read()
    return corpus.with_tokens(docs.select("file_path", "taxonomy", "label", "content"))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class size statistics for the raw corpus to help select training classes."""
    data = DataFolder(spark, data_dir)
    profile = corpus.profile_corpus(data.corpus())
    stat_columns = profile.drop(*corpus.CLASS_KEY).columns
    flagged_profile = corpus.with_listed_flag(profile, data.table("class_list"))
    return flagged_profile.select(*corpus.CLASS_KEY, "listed", *stat_columns)


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's parent directory name, which is the class label for documents."""
    files = DataFolder(spark, data_dir).table("corpus_files")
    return files.select(
        "file_path", paths.label_from_path(F.col("file_path")).alias("label")
    )


def select_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training documents to the classes in ``class_list``."""
    data = DataFolder(spark, data_dir)
    return data.listed(data.table("train_docs"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each prose document on whitespace, preserving token order."""
    docs = DataFolder(spark, data_dir).texts("documents").select("doc_id", "text")
    return corpus.with_tokens(docs, "text", "whitespace")


def skip_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first token of each training document, as ``compat`` training does."""
    return COMPAT.training_view(DataFolder(spark, data_dir).training())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled training documents to an exact, stratified 80/20 train/test split."""
    docs = DataFolder(spark, data_dir).table("train_docs")
    return splitting.stratified_split(docs.select("doc_id", "label"))


def write_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stratified split, partitioned by split and class, and read it back."""
    data = DataFolder(spark, data_dir)
    split = splitting.stratified_split(data.table("train_docs"))
    return sources.write_split(split, data.output("split"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each class's training and test documents, and those that leaked into both sets."""
    data = DataFolder(spark, data_dir)
    return splitting.summarize_split(data.table("train_docs"), data.table("test_docs"))
