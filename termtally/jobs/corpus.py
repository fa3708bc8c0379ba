"""Jobs that prepare a labelled corpus: file listing, splitting and small-file compaction."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import InputError, OutputError
from termtally.functions.paths import document_key, label_from_path, taxonomy_from_path
from termtally.operators.corpus import CLASS_KEY, manifest
from termtally.operators.splitting import DEFAULT_RATIO, DEFAULT_SEED, stratified_split
from termtally.sources.corpus import (
    Classes,
    Corpus,
    Source,
    build_class_table,
    list_corpus,
    open_corpus,
)
from termtally.sources.outputs import VersionedOutput
from termtally.sources.sequence_files import write_sequence_files
from termtally.sources.tables import write_table
from termtally.sources.trees import open_tree, write_tree

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ["file_path", *CLASS_KEY, "split", "content"]
SPLIT_SCHEMA = ", ".join(f"{name} string" for name in SPLIT_COLUMNS)
DEFAULT_PACK_BYTES = 512 << 20
PACK_WRITERS = {"parquet": write_table, "sequence": write_sequence_files}
MAX_LOGGED_CLASSES = 20


@dataclass(frozen=True)
class SplitResult:
    """The documents of a written split, and the requested classes that had no documents."""

    documents: DataFrame
    empty_classes: DataFrame


def list_manifest(
    spark: SparkSession, source: Source, classes: Classes = ()
) -> DataFrame:
    """List the status and class of each file in a corpus without reading its contents."""
    return manifest(list_corpus(spark, source), build_class_table(spark, classes))


def split_documents(corpus: Corpus, ratio: float, seed: int) -> DataFrame:
    """Return the corpus index with ``content`` and a ``split`` assigned from file paths alone."""
    key = document_key(F.col("file_path"))
    return corpus.read(
        stratified_split(corpus.index, ratio, seed, by=["taxonomy"], key=key)
    )


def split_corpus(
    spark: SparkSession,
    source: Source,
    classes: Classes,
    output: str,
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
    as_files: bool = False,
) -> SplitResult:
    """Write a stratified train/test split of the given classes of a corpus.

    The output contains ``documents``, a table partitioned as ``split=/taxonomy=/label=``, and
    ``empty_classes``. With ``as_files``, each split is also written as a plain directory tree
    under ``files/<split>/``.
    """
    corpus = open_corpus(spark, source, classes)
    with VersionedOutput(spark, output).publish(overwrite) as version_path:
        split_docs = split_documents(corpus, ratio, seed).select(*SPLIT_COLUMNS)
        documents = write_table(
            split_docs, f"{version_path}/documents", ("split", *CLASS_KEY)
        )
        if as_files:
            path = F.concat_ws("/", "split", "file_path")
            write_tree(documents.withColumn("file_path", path), f"{version_path}/files")
        present_classes = corpus.index.select(*CLASS_KEY).distinct()
        missing_classes = build_class_table(spark, classes).join(
            present_classes, CLASS_KEY, "left_anti"
        )
        empty_classes = write_table(missing_classes, f"{version_path}/empty_classes")
    for row in empty_classes.take(MAX_LOGGED_CLASSES):
        log.warning("class %s/%s has no documents", row.taxonomy, row.label)
    return SplitResult(documents, empty_classes)


def pack_corpus(
    spark: SparkSession,
    source: Source,
    output: str,
    classes: Classes | None = None,
    bytes_per_file: int = DEFAULT_PACK_BYTES,
    overwrite: bool = False,
    pack_format: str = "parquet",
) -> DataFrame:
    """Compact a corpus into ``documents``, with about ``bytes_per_file`` of text per file.

    The format is ``parquet`` or ``sequence`` (Hadoop SequenceFiles). The output is published only
    if its document and byte counts match the source listing. Either format can be used in place
    of the directory tree in every other job.
    """
    if pack_format not in PACK_WRITERS:
        raise InputError(
            f"the format must be one of {sorted(PACK_WRITERS)}, not {pack_format!r}"
        )
    corpus = open_corpus(spark, source, classes)
    size_aggs = [F.count("*"), F.zeroifnull(F.sum("n_bytes"))]
    with VersionedOutput(spark, output).publish(overwrite) as version_path:
        expected_size = tuple(corpus.index.agg(*size_aggs).first())
        # Coalescing instead would make one task open all the source files for each output file.
        docs = _select_pack_columns(corpus.read()).repartition(
            expected_size[1] // bytes_per_file + 1, "file_path"
        )
        packed_docs = _select_pack_columns(
            PACK_WRITERS[pack_format](docs, f"{version_path}/documents")
        )
        actual_size = tuple(packed_docs.agg(*size_aggs).first())
        if actual_size != expected_size:
            raise OutputError(
                f"listed {expected_size} documents and bytes, but packed {actual_size}"
            )
    return packed_docs


def _select_pack_columns(files: DataFrame) -> DataFrame:
    """Select the packed corpus columns, all derived from ``file_path`` and ``content``."""
    path = F.col("file_path")
    return files.select(
        path,
        taxonomy_from_path(path).alias("taxonomy"),
        label_from_path(path).alias("label"),
        "content",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )


def write_inventory(
    spark: SparkSession, tree: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Write an inventory of a directory tree to ``files`` so later jobs can skip file listing."""
    with VersionedOutput(spark, output).publish(overwrite) as version_path:
        return write_table(open_tree(spark, tree).all_files(), f"{version_path}/files")


def unpack_corpus(spark: SparkSession, source: Source, root: str) -> int:
    """Unpack a corpus into a new directory tree and return the number of documents."""
    return write_tree(open_corpus(spark, source).read(), root)
