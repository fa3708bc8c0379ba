"""Aggregate the document and term counts that make up a model.

All counts are partially aggregated before the shuffle, so a skewed class or term contributes
only one row per task.

A *tally* stores the whole model in one table of ``label``, ``term`` and ``n``: the term counts,
plus one row per class with a null term and the document count in ``n``. Tallies can be added
and subtracted, which is enough to support model merges, incremental updates and streaming.

A document too large for one row may be split across several. Rows after the first are flagged
``_continued`` and contribute to token counts but not to document counts.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.tokens import truncate_at_hyphen, append_document_marker

CONTINUATION_COLUMN = "_continued"


def is_document_start(docs: DataFrame) -> Column:
    """Return whether a row is a whole document or the first chunk of one."""
    return (
        ~F.col(CONTINUATION_COLUMN)
        if CONTINUATION_COLUMN in docs.columns
        else F.lit(True)
    )


def filter_labelled(docs: DataFrame) -> DataFrame:
    """Keep documents with a non-null label."""
    return docs.filter(F.col("label").isNotNull())


def count_docs_and_terms(
    docs: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Count documents and terms per class in one pass, optionally weighted by ``weight``."""
    tokens = F.when(
        is_document_start(docs), append_document_marker(F.col("tokens"))
    ).otherwise(F.col("tokens"))
    terms = filter_labelled(docs).withColumn("term", F.explode(tokens))
    count_expr = F.count("*") if weight is None else F.sum(weight)
    return terms.groupBy(*by, "label", "term").agg(count_expr.alias("n"))


def add_tallies(*tallies: DataFrame) -> DataFrame:
    """Sum tallies by key, dropping rows whose total is zero."""
    combined = reduce(DataFrame.unionByName, tallies)
    keys = [column for column in combined.columns if column != "n"]
    return combined.groupBy(*keys).agg(F.sum("n").alias("n")).filter(F.col("n") != 0)


def extract_term_counts(counts: DataFrame) -> DataFrame:
    """Return the term count rows of a tally."""
    return counts.filter(F.col("term").isNotNull())


def aggregate_class_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a tally into per-class statistics."""
    is_term = F.col("term").isNotNull()
    return counts.groupBy(*by, "label").agg(
        F.sum(F.when(is_term, 0).otherwise(F.col("n"))).alias("n_docs"),
        F.sum(F.when(is_term, F.col("n")).otherwise(0)).alias("n_tokens"),
        F.count("term").alias("n_terms"),
    )


def count_docs_per_class(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count documents per class, including empty documents. Does not read the tokens."""
    doc_starts = filter_labelled(docs).filter(is_document_start(docs))
    return doc_starts.groupBy(*by, "label").agg(F.count("*").alias("n_docs"))


def count_terms_per_class(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences per class and term."""
    return extract_term_counts(count_docs_and_terms(docs, by))


def class_totals(term_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tokens (``n_tokens``) and distinct terms (``n_terms``) for each class with tokens."""
    return term_counts.groupBy(*by, "label").agg(
        F.sum("n").alias("n_tokens"), F.count("*").alias("n_terms")
    )


def total_docs(doc_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum document counts across all classes."""
    return doc_counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("n_docs")).alias("total_docs")
    )


def class_stats(
    doc_counts: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join document counts to totals, filling in zeros for classes without tokens."""
    return doc_counts.join(totals, [*by, "label"], "left").fillna(
        0, ["n_tokens", "n_terms"]
    )


def collapse_hyphen_terms(
    term_counts: DataFrame, by: Sequence[str] = (), precedence: str = "term"
) -> DataFrame:
    """Truncate terms at the first hyphen. On a collision, keep one count instead of summing.

    The row with the highest ``precedence`` is kept. ``source_term`` is its original term,
    ``n_sources`` the number of colliding rows and ``n_lost`` the sum of the discarded counts.
    """
    retained_count = F.max_by("n", precedence)
    return term_counts.groupBy(
        *by, "label", truncate_at_hyphen(F.col("term")).alias("term")
    ).agg(
        F.max_by("term", precedence).alias("source_term"),
        retained_count.alias("n"),
        F.count("*").alias("n_sources"),
        (F.sum("n") - retained_count).alias("n_lost"),
    )
