"""Test deduplication of line windows against a sequential reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from termtally.llm.frames import id_sort_key
from termtally.llm.line_dedup import (
    _find_duplicate_windows,
    _fingerprint_windows,
    remove_repeated_lines,
)
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, make_docs_df
from tests.plans import count_shuffled_rows


def brute_force_line_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip(" \t\r"):
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(removed_indices)
    return [results[row] for row in rows]


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, window):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdef", "", " "], k=rng.randrange(25)))
        for _ in range(80)
    ]
    docs_df = make_docs_df(spark, [*enumerate(texts), *make_edge_case_texts()])
    sorted_rows = list(
        map(tuple, docs_df.orderBy(id_sort_key(), F.xxhash64("text")).collect())
    )
    assert_rows(
        remove_repeated_lines(docs_df, window).drop("removed"),
        brute_force_line_dedup(sorted_rows, window),
    )


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "abcd"), (2, "xyz"), (3, "-abcdxyz+bcd"), (4, ["ab", "", "c"])]
    deduped_df = remove_repeated_lines(
        make_docs_df(spark, [(i, "\n".join(text)) for i, text in rows])
    )
    removed = {
        row.doc_id: (row.text, row.removed)
        for row in deduped_df.collect()
        if row.removed
    }
    assert removed == {3: ("-\n+", [(1, 8), (9, 12)])}


def test_unchanged_texts_are_not_shuffled(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    docs_df = make_docs_df(spark, [(i, f"a\nb\n{i % 1900}") for i in range(2000)])
    deduped_df = remove_repeated_lines(docs_df)
    assert 100 <= count_shuffled_rows(deduped_df, "row") <= 150
    assert deduped_df.filter("n_removed_lines = 3").count() == 100


def test_window_shared_by_all_documents_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    docs_df = spark.range(4000).selectExpr("id AS doc_id", r"'a\nb\nc' AS text")
    duplicates_df = _find_duplicate_windows(_fingerprint_windows(docs_df, 3))
    partition_sizes = [
        n for _, n in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1400
