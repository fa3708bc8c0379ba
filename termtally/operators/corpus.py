"""Filter, tokenize, validate and profile documents."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.errors import InputError
from termtally.functions import paths
from termtally.functions.tokens import tokenize, append_document_marker
from termtally.operators.joins import (
    join_classes,
    join_document_values,
    materialize_and_measure,
    with_totals,
)
from termtally.operators.ranking import get_latest_per_key
from termtally.operators.reuse import is_literal, pin

CLASS_KEY = ["taxonomy", "label"]
MAX_CLASSES_IN_FILTER = 500


def with_tokens(
    docs: DataFrame, text_col: str = "content", mode: str = "lines"
) -> DataFrame:
    """Replace a text column with a ``tokens`` column."""
    return docs.withColumn("tokens", tokenize(F.col(text_col), mode)).drop(text_col)


def with_distinct_tokens(docs: DataFrame) -> DataFrame:
    """Deduplicate tokens within each document, so term counts become document frequencies."""
    return docs.withColumn("tokens", F.array_distinct("tokens"))


def explode_token_lines(docs: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per line, with the line as ``term``."""
    return docs.withColumn("term", F.explode(tokenize(F.col("content")))).drop(
        "content"
    )


def deduplicate_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, assuming rows with the same id are identical."""
    return docs.dropDuplicates(["doc_id"])


def exclude_overlapping_docs(docs: DataFrame, other_docs: DataFrame) -> DataFrame:
    """Drop documents whose id appears in ``other_docs``. The overlap is computed on ids only."""
    overlap = materialize_and_measure(
        docs.select("doc_id").intersect(other_docs.select("doc_id"))
    )
    return (
        join_document_values(docs, overlap, how="left_anti") if overlap.n_rows else docs
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each document. A null label retracts earlier reviews."""
    return get_latest_per_key(reviews, ["doc_id"], ["reviewed_at", "review_id"])


def require_unique_ids(docs: DataFrame) -> None:
    """Fail if a ``doc_id`` is null or repeated."""
    id_counts = docs.groupBy("doc_id").count()
    invalid_ids = id_counts.filter(F.col("doc_id").isNull() | (F.col("count") > 1))
    n_invalid, example = invalid_ids.agg(F.count("*"), F.min("doc_id")).first()
    if n_invalid:
        raise InputError(
            f"{n_invalid} doc_id values are null or repeated, such as {example!r}"
        )


def select_classes(docs: DataFrame, classes: DataFrame | Sequence[str]) -> DataFrame:
    """Filter documents to the given classes. Duplicate classes are ignored.

    ``classes`` is a list or DataFrame of labels; ``taxonomy`` is also matched when both
    DataFrames have it. Small class lists become a predicate that is pushed down to the scan.
    """
    if not isinstance(classes, DataFrame):
        return docs.filter(F.col("label").isin(list(classes)))
    join_keys = [
        key for key in CLASS_KEY if key in docs.columns and key in classes.columns
    ]
    classes = pin(classes.select(*join_keys))
    if (
        not is_literal(classes)
        or len(class_rows := classes.collect()) > MAX_CLASSES_IN_FILTER
    ):
        return join_classes(docs, classes, join_keys, "left_semi").select(*docs.columns)
    labels_by_taxonomy = defaultdict(list)
    for *taxonomy, label in class_rows:
        labels_by_taxonomy[tuple(taxonomy)].append(label)
    is_selected = F.lit(False)
    for taxonomy, labels in labels_by_taxonomy.items():
        in_taxonomy = F.col("taxonomy") == taxonomy[0] if taxonomy else F.lit(True)
        is_selected |= in_taxonomy & F.col("label").isin(labels)
    return docs.filter(is_selected)


def with_listed_flag(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a ``listed`` flag for whether the row's taxonomy and label appear in ``classes``."""
    listed_classes = (
        classes.select(*CLASS_KEY).distinct().withColumn("listed", F.lit(True))
    )
    return join_classes(df, listed_classes, CLASS_KEY, "left").fillna(False, ["listed"])


def filter_document_files(files: DataFrame) -> DataFrame:
    """Keep files whose path matches ``taxonomy/label/name``, adding ``taxonomy`` and ``label``."""
    path = F.col("file_path")
    return files.filter(paths.file_status(path) == "document").withColumns(
        {
            "taxonomy": paths.taxonomy_from_path(path),
            "label": paths.label_from_path(path),
        }
    )


def manifest(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each file's ``status``, plus the class, key and ``listed`` flag for documents."""
    path = F.col("file_path")
    is_document = F.col("status") == "document"
    file_metadata = files.select(
        path, paths.file_status(path).alias("status")
    ).withColumns(
        {
            "taxonomy": F.when(is_document, paths.taxonomy_from_path(path)),
            "label": F.when(is_document, paths.label_from_path(path)),
            "doc_key": F.when(is_document, paths.document_key(path)),
        }
    )
    listed = F.when(is_document, F.col("listed")).alias("listed")
    return with_listed_flag(file_metadata, classes).select(
        *file_metadata.columns, listed
    )


def profile_corpus(docs: DataFrame) -> DataFrame:
    """Compute document, token and vocabulary statistics per taxonomy and class in one pass.

    The document marker is appended after the tokens, so its position equals the document length.
    """
    occurrences = docs.select(
        *CLASS_KEY,
        F.posexplode(append_document_marker(F.col("tokens"))).alias("position", "term"),
    )
    term_stats = occurrences.groupBy(*CLASS_KEY, "term").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("position") == 0).alias("n_first"),
        F.max("position").cast("bigint").alias("last"),
    )
    is_marker, n = F.col("term").isNull(), F.col("n")
    class_stats = term_stats.groupBy(*CLASS_KEY).agg(
        F.max(F.when(is_marker, n)).alias("n_docs"),
        F.max(F.when(is_marker, F.col("n_first"))).alias("n_empty"),
        F.sum(F.when(is_marker, 0).otherwise(n)).alias("n_tokens"),
        F.count("term").alias("n_terms"),
        F.count_if(~is_marker & (n == 1)).alias("n_once"),
        F.max(F.when(is_marker, F.col("last"))).alias("max_tokens"),
    )
    totals = with_totals(pin(class_stats), ["taxonomy"], all_docs=F.sum("n_docs"))
    return totals.withColumn("doc_share", F.col("n_docs") / F.col("all_docs")).drop(
        "all_docs"
    )
