"""Read documents from a directory tree, a table or a job's output."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import InputError
from termtally.functions import paths
from termtally.operators.corpus import (
    CLASS_KEY,
    filter_document_files,
    select_classes,
    explode_token_lines,
)
from termtally.operators.counting import CONTINUATION_COLUMN
from termtally.operators.reuse import create_literal_table
from termtally.session import run_concurrently
from termtally.sources import storage
from termtally.sources.listing import iter_entries
from termtally.sources.outputs import resolve_version_path
from termtally.sources.sequence_files import is_sequence_file, read_sequence_files
from termtally.sources.tables import repartition_if_small, write_table
from termtally.sources.trees import Tree, open_tree

Source = str | DataFrame | Tree
Classes = DataFrame | Sequence[str]

PARQUET_MAGIC = b"PAR1"
FORMAT_DETECTION_SAMPLE_SIZE = 100


def _detect_table_format(spark: SparkSession, path: str) -> str | None:
    """Return ``parquet``, ``sequence``, or None for plain files. Samples a directory's first entries."""
    if storage.is_file(spark, path):
        if storage.read_first_bytes(spark, path, len(PARQUET_MAGIC)) == PARQUET_MAGIC:
            return "parquet"
        return "sequence" if is_sequence_file(spark, path) else None
    visible = (
        e
        for e in iter_entries(spark, open_tree(spark, path).store)
        if e.name[0] not in "_."
    )
    entries = list(islice(visible, FORMAT_DETECTION_SAMPLE_SIZE))
    if any(entry.name.endswith(".parquet") for entry in entries):
        return "parquet"
    parts = (
        e
        for e in entries
        if ("=" in e.name if e.is_folder else e.name.startswith("part-"))
    )
    first_part = min((part.name for part in parts), default=None)
    return first_part and _detect_table_format(spark, f"{path}/{first_part}")


def open_table(spark: SparkSession, source: Source) -> DataFrame | None:
    """Open a DataFrame, Parquet or SequenceFile source. Return None for plain files."""
    if not isinstance(source, str):
        return source if isinstance(source, DataFrame) else None
    source = resolve_version_path(spark, source)
    if not storage.exists(spark, source):
        raise InputError(f"{source} does not exist")
    readers = {"parquet": read_parquet, "sequence": read_sequence_files}
    table_format = _detect_table_format(spark, source)
    return table_format and readers[table_format](spark, source)


def _open_source_tree(
    spark: SparkSession, source: str | Tree, folder: str | None = None
) -> Tree:
    if isinstance(source, Tree):
        return source.below(folder) if folder else source
    return open_tree(
        spark, resolve_version_path(spark, f"{source}/{folder}" if folder else source)
    )


def require_table(spark: SparkSession, source: Source) -> DataFrame:
    """Open the source as a table, raising ``InputError`` if it is not one."""
    df = open_table(spark, source)
    if df is None:
        raise InputError(f"{source} is not a Parquet table")
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with class columns as strings, so partition value 01 is not parsed as 1."""
    df = spark.read.parquet(path)
    if all(dtype == "string" for name, dtype in df.dtypes if name in CLASS_KEY):
        return df
    string_casts = {
        name: F.col(name).cast("string") for name in CLASS_KEY if name in df.columns
    }
    if storage.glob_exists(spark, f"{path}/*=*"):
        return spark.read.schema(df.withColumns(string_casts).schema).parquet(path)
    return df.withColumns(string_casts)


def build_class_table(spark: SparkSession, classes: Classes) -> DataFrame:
    """Return distinct ``taxonomy`` and ``label`` pairs from a DataFrame or ``taxonomy/label`` names."""
    if isinstance(classes, DataFrame):
        return classes.select(*CLASS_KEY).distinct()
    class_keys = [name.split("/") for name in sorted(set(classes))]
    if any(len(key) != 2 for key in class_keys):
        raise InputError(f"name classes as taxonomy/label, not as {list(classes)}")
    return create_literal_table(spark, class_keys, "taxonomy string, label string")


def build_label_table(
    spark: SparkSession, labels: Classes, taxonomy: str | None = None
) -> DataFrame:
    """Return distinct ``label`` values from a list, or a DataFrame optionally filtered by taxonomy."""
    if not isinstance(labels, DataFrame):
        return create_literal_table(
            spark, [(label,) for label in sorted(set(labels))], "label string"
        )
    if taxonomy is not None and "taxonomy" in labels.columns:
        labels = labels.filter(F.col("taxonomy") == taxonomy)
    return labels.select("label").distinct()


def fingerprint_agg(*columns: str) -> Column:
    """Build an order-independent fingerprint aggregate from the row count and sum of row hashes."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(20)"))
    return F.concat_ws(
        ":", F.count("*"), F.coalesce(hash_sum.cast("string"), F.lit("None"))
    )


def _compute_fingerprint(df: DataFrame) -> str:
    return df.agg(fingerprint_agg("*")).first()[0]


def describe_inputs(
    spark: SparkSession, source: Source, classes: Classes | None
) -> dict:
    """Fingerprint a job's inputs so that a resumed run can verify they are unchanged.

    A table's fingerprint covers all its values; a tree's covers file names, sizes and mtimes.
    """

    def fingerprint_data() -> str:
        df = open_table(spark, source)
        return _compute_fingerprint(df or _open_source_tree(spark, source).all_files())

    def describe_classes() -> str | list[str] | None:
        if isinstance(classes, DataFrame):
            keys = [key for key in CLASS_KEY if key in classes.columns]
            return _compute_fingerprint(classes.select(*keys).distinct())
        return None if classes is None else sorted(set(classes))

    return dict(
        zip(
            ("data", "classes"),
            run_concurrently(spark, fingerprint_data, describe_classes),
        )
    )


@dataclass(frozen=True)
class Corpus:
    """Documents stored in a ``taxonomy/label/name`` directory tree or a table of such files.

    ``index`` has ``file_path``, ``taxonomy``, ``label`` and ``n_bytes``. Querying it does not open
    the tree's files, so a job can filter and split documents before calling ``read``.
    """

    index: DataFrame
    tree: Tree | None = None

    def read(self, index: DataFrame | None = None) -> DataFrame:
        """Return the index, or a DataFrame derived from it, with ``content`` loaded."""
        index_df = self.index if index is None else index
        return index_df if self.tree is None else self.tree.read(index_df)

    def lines(self) -> DataFrame:
        """Return one row per document line, as ``term``. Large files are split across tasks."""
        chunks = (
            self.index if self.tree is None else self.tree.read_in_pieces(self.index)
        )
        return explode_token_lines(chunks.select("file_path", *CLASS_KEY, "content"))


def open_corpus(
    spark: SparkSession, source: Source, classes: Classes | None = None
) -> Corpus:
    """Open a corpus, optionally filtered to ``classes``. Excluded directories are not listed."""
    df = open_table(spark, source)
    classes_df = None if classes is None else build_class_table(spark, classes)
    if df is None:
        folder = F.concat_ws("/", *CLASS_KEY).alias("file_path")
        folders = None if classes_df is None else classes_df.select(folder)
        tree = _open_source_tree(spark, source)
        return Corpus(filter_document_files(tree.documents(3, folders)), tree)
    n_bytes = F.octet_length("content").cast("bigint").alias("n_bytes")
    index = filter_document_files(df.select("file_path", "content", n_bytes))
    return Corpus(index if classes_df is None else select_classes(index, classes_df))


def list_corpus(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``file_path`` of every file, including non-documents, without reading content."""
    return (
        open_table(spark, source) or _open_source_tree(spark, source).all_files()
    ).select("file_path")


def _read_class_folders(
    tree: Tree, labels: DataFrame | None, in_pieces: bool
) -> DataFrame:
    files = tree.documents(2, None if labels is None else labels.toDF("file_path"))
    path = F.col("file_path")
    columns = [
        path.alias("doc_id"),
        paths.label_from_path(path).alias("label"),
        "content",
    ]
    if in_pieces:
        return tree.read_in_pieces(files).select(
            *columns, (F.col("offset") > 0).alias(CONTINUATION_COLUMN)
        )
    return tree.read(files).select(*columns)


def _ensure_doc_id(df: DataFrame, source: Source) -> DataFrame:
    """Derive a missing ``doc_id`` from ``file_path``. A DataFrame source keeps its partitioning."""
    if "content" not in df.columns or not {"doc_id", "file_path"} & set(df.columns):
        raise InputError(
            f"documents need content and doc_id or file_path, not {df.columns}"
        )
    if "doc_id" not in df.columns:
        files = filter_document_files(df.select("file_path", "content"))
        df = files.withColumnRenamed("file_path", "doc_id")
    return df if isinstance(source, DataFrame) else repartition_if_small(df)


def read_documents(
    spark: SparkSession,
    source: Source,
    labels: Classes | None = None,
    taxonomy: str | None = None,
    in_pieces: bool = False,
) -> DataFrame:
    """Read ``doc_id`` and ``content``, plus ``label`` and other columns if the source has them.

    The source is a document table, a file table, or a directory with one subdirectory per class.
    A file's path is its ID. ``taxonomy`` selects one top-level corpus directory and ``labels``
    selects classes; empty classes are skipped. ``in_pieces`` allows splitting a large file into
    multiple rows, which is suitable for counting (see ``counting``) but not for scoring.
    """
    df = open_table(spark, source)
    if df is None:
        labels_df = (
            None if labels is None else build_label_table(spark, labels, taxonomy)
        )
        return _read_class_folders(
            _open_source_tree(spark, source, taxonomy), labels_df, in_pieces
        )
    docs = _ensure_doc_id(df, source)
    if taxonomy is not None:
        docs = docs.filter(F.col("taxonomy") == taxonomy)
    return docs if labels is None else select_classes(docs, labels)


def read_unlabelled(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``doc_id`` and ``content`` from a table, a single file, or a directory (recursively)."""
    df = open_table(spark, source)
    if df is not None:
        return _ensure_doc_id(df, source).select("doc_id", "content")
    if isinstance(source, str) and storage.is_file(
        spark, path := resolve_version_path(spark, source)
    ):
        tree = open_tree(spark, posixpath.dirname(path) or ".")
        entry = (posixpath.basename(path), storage.get_size_bytes(spark, path))
        files = create_literal_table(spark, [entry], "file_path string, n_bytes bigint")
    else:
        tree = _open_source_tree(spark, source)
        files = tree.all_files().filter(
            ~F.col("file_path").rlike(paths.HIDDEN_SEGMENT_PATTERN)
        )
    return tree.read(files).select(F.col("file_path").alias("doc_id"), "content")


def write_split(docs: DataFrame, path: str) -> DataFrame:
    """Write documents partitioned by ``split`` and ``class``, and read them back.

    The label is also kept as a data column because a partition value cannot be an empty string.
    """
    docs_with_class = docs.withColumn("class", F.col("label"))
    return write_table(docs_with_class, path, ("split", "class")).drop("class")
