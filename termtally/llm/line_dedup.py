"""Removing runs of lines that occurred earlier in the corpus, in built-in functions only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.llm.frames import (
    document_key_columns,
    select_as,
    store,
    text_or_empty,
    restore_input_columns,
    nest_input_columns,
)
from termtally.llm.spans import (
    projection_barrier,
    map_gaps,
    merge_spans,
    span,
    total_length,
)
from termtally.operators.joins import materialize_and_measure, compute_salt
from termtally.operators.sparse_join import join_sparse

LOCATION_COLUMNS = ("doc", "version", "start")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that lies in a later occurrence of some ``window`` consecutive lines.

    Lines end at a line feed and are compared exactly. Occurrences are ordered by id and then by
    position, so repeats inside a document count too; different texts under one id are ordered
    by their hash. Windows overlap and are judged on the input. Wholly blank ones are ignored.

    Replaces ``text`` and adds ``n_lines``, ``n_removed_lines`` and ``removed``: the maximal
    removed runs as ``start`` and exclusive ``end``, counted from 0. A null or empty text is one
    blank line and comes back empty. Repeated rows are one document, and null ids come last.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    later = _find_duplicate_windows(_fingerprint_windows(docs, window).distinct())
    spans = F.sort_array(F.collect_set(span(F.col("start"), F.col("start") + window)))
    found = materialize_and_measure(
        later.groupBy("doc", "version").agg(spans.alias("spans")), store
    )
    rows = join_sparse(
        nest_input_columns(docs, **document_key_columns()), found, ["doc", "version"]
    )
    parts = projection_barrier(
        lines=F.split(text_or_empty("row.text"), "\n"),
        removed=merge_spans(F.coalesce("spans", F.array())),
    )
    kept = map_gaps(
        F.col("removed"), F.size("lines"), lambda at, n: F.slice("lines", at, n)
    )
    return restore_input_columns(
        rows.select("row", parts),
        text=F.array_join(F.flatten(kept), "\n"),
        n_lines=F.size("lines").cast("bigint"),
        n_removed_lines=total_length(F.col("removed")),
        removed=F.col("removed"),
    )


def _fingerprint_windows(docs: DataFrame, window: int) -> DataFrame:
    """The place and 128-bit fingerprint of every window that is not blank."""
    lines = select_as(
        docs, **document_key_columns(), lines=F.split(text_or_empty(), "\n")
    )
    n_windows = F.greatest(F.size("lines") - window + 1, F.lit(0))
    shifted = [
        F.slice("lines", k + 1, n_windows).alias(f"line{k}") for k in range(window)
    ]
    windows = lines.select(
        "doc", "version", F.posexplode(F.arrays_zip(*shifted)).alias("start", "lines")
    )
    content = [F.col(f"lines.line{k}") for k in range(window)]
    return windows.filter(F.btrim(F.concat(*content), F.lit(" \t\r")) != "").select(
        *LOCATION_COLUMNS,
        F.xxhash64(*content).alias("high"),
        F.xxhash64(F.lit(1), *content).alias("low"),
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """The places of all occurrences but the first, found by a knock-out in two heats.

    A window's occurrences are ranked within salted groups, and only each group's first goes on
    to meet the others. However common a window is, no task ranks more than its share of it.
    """
    salted = windows.withColumn(
        "salt", compute_salt(windows.sparkSession, F.struct(*LOCATION_COLUMNS))
    )
    heat = Window.partitionBy("high", "low", "salt").orderBy(*LOCATION_COLUMNS)
    final = Window.partitionBy("high", "low").orderBy(*LOCATION_COLUMNS)
    beaten = salted.withColumn("rank", F.rank().over(heat)).filter("rank > 1")
    # A filter on the rank would be pushed below the shuffle, which both branches should share.
    winners = salted.withColumn("ahead", F.lag("start").over(heat)).filter(
        "ahead IS NULL"
    )
    beaten_in_final = winners.withColumn("rank", F.rank().over(final)).filter(
        "rank > 1"
    )
    return beaten.select(*LOCATION_COLUMNS).union(
        beaten_in_final.select(*LOCATION_COLUMNS)
    )
